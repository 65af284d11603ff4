"""Text normalization for matching titles, artist credits and hashtags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelift.functions import ColumnOrName, as_column

_HASHTAG_PATTERN = r"#([\p{L}\p{M}\p{Nd}_]+)"


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC so that composed and decomposed accents compare equal.

    Non-ASCII strings go through the ICU library bundled with Spark, which avoids a Python UDF.
    Spark does not push filters past ``reflect`` calls or allow them in join conditions or
    aggregates: filter first, then select the result as a separate column.
    """
    text = as_column(text)
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(text)


def normalize_case_and_spaces(text: ColumnOrName) -> Column:
    """Lowercase the text, collapse repeated spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), " +", " "))


def split_artist_names(artists: ColumnOrName, ignore_case: bool = False) -> Column:
    """Split an artist credit such as ``"Ana, Bo"`` into distinct, non-empty, NFC-normalized names."""
    credit = F.lower(normalize_nfc(artists)) if ignore_case else normalize_nfc(artists)
    names = F.transform(F.split(credit, ", "), lambda name: F.trim(name))
    return F.array_distinct(F.array_remove(names, ""))


def hashtags(*columns: ColumnOrName) -> Column:
    """Extract the distinct lowercase hashtags from the columns, without the leading ``#``."""
    tags = F.regexp_extract_all(
        normalize_nfc(F.concat_ws(" ", *columns)), F.lit(_HASHTAG_PATTERN), 1
    )
    return F.array_distinct(F.transform(tags, lambda tag: F.lower(tag)))
