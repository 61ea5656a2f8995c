"""String cleaning, decoding and masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.util import as_col


def decode_base64_text(c: Column | str) -> Column:
    """Base64 text to UTF-8 text; NULL or undecodable input gives NULL."""
    return F.try_to_binary(as_col(c), F.lit("base64")).cast("string")


def title_case(c: Column | str) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and
    lower-case the rest."""
    return F.initcap(F.trim(as_col(c)))


def mask_email(c: Column | str) -> Column:
    """First character, four asterisks, last four characters; NULL stays NULL."""
    c = as_col(c)
    return F.concat(F.left(c, F.lit(1)), F.lit("****"), F.right(c, F.lit(4)))


def mask_email_domain(c: Column | str) -> Column:
    """Four asterisks, '@' and the text after the last '@'; NULL stays NULL."""
    return F.concat(F.lit("****@"), F.substring_index(as_col(c), "@", -1))


def split_delimited(line: Column | str, sep: str) -> Column:
    """Split one delimited text line into its fields.

    Fields may be wrapped in double quotes and then hold the separator; a
    doubled quote inside stands for one quote.  The quotes are removed.  An
    empty line is one empty field.  The pattern is linear in the line length.
    """
    s = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    pattern = f'{s}("(?:[^"]|"")*"|[^{s}]*)'
    raw = F.regexp_extract_all(F.concat(F.lit(sep), as_col(line)), F.lit(pattern), 1)
    return F.transform(raw, unquote_field)


def unquote_field(field: Column) -> Column:
    """Remove surrounding double quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)
