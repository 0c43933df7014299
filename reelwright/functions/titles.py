"""Parse and normalize season markers in titles, such as 第2季 and 第二季."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.text import HAN_CHARACTER

# Patterns for season markers written in ASCII digits, in Chinese characters, or in either form.
DIGIT_SEASON_PATTERN = "第([0-9]+)季"
HAN_SEASON_PATTERN = f"第{HAN_CHARACTER}+季"
ANY_SEASON_PATTERN = f"第(?:[0-9]+|{HAN_CHARACTER}+)季"

# Chinese digits from 0 to 9, and the place-value unit for each position of a ten-digit number.
CHINESE_DIGITS = "零一二三四五六七八九"
PLACE_UNITS = ("十", "亿", "千", "百", "十", "万", "千", "百", "十", "")

_NUMERAL_REWRITES = (
    # Append the place-value unit to each digit.
    (
        "(.)" * 10,
        "".join(f"${place}{unit}" for place, unit in enumerate(PLACE_UNITS, 1)),
    ),
    # Remove the unit from zeros and from all-zero groups.
    ("0[千百十]", "0"),
    ("^00亿|0000万", "0"),
    # Strip zeros at the start of the number and at the end of a group.
    ("^0+|(?<=[千百十])0+(?=亿|万|$)", ""),
    ("0+", "0"),
    # Omit the leading one for 10 to 19.
    ("^1(?=十[1-9]?$)", ""),
)


def to_chinese_numeral(number: Column, strict: bool = False) -> Column:
    """Convert a 32-bit integer to the Chinese numeral format used to match catalogue titles.

    Zero yields an empty string, and multiples of 10000 keep a trailing 零 (10000 is 一万零)
    unless ``strict`` is set.
    """
    text = F.lpad(F.abs(number.cast("bigint")).cast("string"), len(PLACE_UNITS), "0")
    for pattern, replacement in _NUMERAL_REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    if strict:
        text = F.regexp_replace(text, "0$", "")
    sign = F.when(number < 0, "负").otherwise("")
    return F.concat(sign, F.translate(text, "0123456789", CHINESE_DIGITS))


def extract_season_marker(text: Column) -> Column:
    """Extract the first Chinese season marker, falling back to the first digit marker or null."""
    return F.coalesce(
        F.regexp_substr(text, F.lit(HAN_SEASON_PATTERN)),
        F.regexp_substr(text, F.lit(DIGIT_SEASON_PATTERN)),
    )


def normalize_season(title: Column) -> Column:
    """Convert every occurrence of the title's first digit season marker to Chinese numerals.

    Other markers and numbers that overflow 32 bits are left unchanged.
    """

    def build_marker(number: Column) -> Column:
        return F.concat(F.lit("第"), number, F.lit("季"))

    digits = F.regexp_extract(title, DIGIT_SEASON_PATTERN, 1)
    numeral = to_chinese_numeral(F.nullif(digits, F.lit("")).try_cast("int"))
    return F.coalesce(
        F.replace(title, build_marker(digits), build_marker(numeral)), title
    )


def append_season_from_alias(name: Column, alias: Column) -> Column:
    """Append the season marker from ``alias`` if ``name`` does not already have one."""
    with_season = F.when(
        ~name.rlike(ANY_SEASON_PATTERN),
        F.concat(name, F.lit(" "), extract_season_marker(alias)),
    )
    return F.coalesce(with_season, name)


def extract_series_title(title: Column) -> Column:
    """Remove the first season marker from a title and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(title, rf"(?s)\A(.*?){ANY_SEASON_PATTERN}", "$1"))
