"""Clean, merge and audit the daily crawls of four catalogues whose only join key is the title."""
