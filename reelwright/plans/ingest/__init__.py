"""Loading crawled review documents into day-partitioned warehouse tables."""
