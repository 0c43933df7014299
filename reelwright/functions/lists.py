"""Helpers for lists serialized as strings, such as tags and genres."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tags(text: Column, keep_trailing: bool = True) -> Column:
    """Split on commas, keeping empty tags; an empty string yields one empty tag.

    If ``keep_trailing`` is false, trailing empty tags are dropped, so a string of only commas
    yields an empty array.
    """
    if keep_trailing:
        return F.split(text, ",")
    only_commas = text.rlike(r"\A,+\z")
    return F.when(only_commas, F.array()).otherwise(
        F.split(F.rtrim(text, F.lit(",")), ",")
    )


def term_frequencies(terms: Column) -> Column:
    """Return the distinct elements of an array as structs of ``term`` and its count ``tf``."""

    def find_run_ends(sorted_terms: Column) -> Column:
        indexed = F.transform(
            sorted_terms, lambda x, i: F.struct(x.alias("term"), (i + 1).alias("end"))
        )
        return F.filter(
            indexed, lambda x: ~x["term"].eqNullSafe(F.get(sorted_terms, x["end"]))
        )

    def compute_run_lengths(run_ends: Column) -> Column:
        def to_term_frequency(run: Column, i: Column) -> Column:
            tf = run["end"] - F.zeroifnull(F.get(run_ends, i - 1)["end"])
            return F.struct(run["term"].alias("term"), tf.cast("bigint").alias("tf"))

        return F.transform(run_ends, to_term_frequency)

    # Each step runs over a one-element array, which makes Spark evaluate its input only once.
    return F.transform(
        F.transform(F.array(F.sort_array(terms)), find_run_ends), compute_run_lengths
    )[0]


def split_slashes(text: Column) -> Column:
    """Split on slashes and drop empty elements."""
    return F.array_remove(F.split(text, "/"), "")


def json_strings(text: Column) -> Column:
    """Parse a JSON array of strings; return null for malformed JSON or a schema mismatch."""
    return F.when(_is_json_array_of(text, "STRING"), F.from_json(text, "array<string>"))


def json_names(text: Column) -> Column:
    """Extract each object's ``name`` from a JSON array; null for bad JSON or a schema mismatch."""
    objects = F.from_json(text, "array<struct<name: string>>")
    return F.when(_is_json_array_of(text, "OBJECT"), objects["name"])


def _is_json_array_of(text: Column, element_type: str) -> Column:
    """Validate the schema, since ``from_json`` coerces mismatched types and ignores trailing text.

    The text is wrapped in an object with a final sentinel field, which the parser only reaches
    if there is no trailing text.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"list":'), text, F.lit(',"end":true}')))
    schema_pattern = f"^OBJECT<end: BOOLEAN, list: ARRAY<(VOID|{element_type})"
    return F.schema_of_variant(wrapped).rlike(schema_pattern)
