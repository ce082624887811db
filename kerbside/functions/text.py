"""Text normalization for manually entered identifiers and categories."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName

_SPACES = " \N{NO-BREAK SPACE}"


def normalize_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and no-break spaces and lowercase A-Z, leaving other letters unchanged."""
    return F.translate(
        F.btrim(text, F.lit(_SPACES)), string.ascii_uppercase, string.ascii_lowercase
    )


def fill_template(template: str, **fields: Column) -> Column:
    """Substitute column values into the named fields of a ``str.format``-style template."""
    parts = []
    for literal, field_name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if field_name is not None:
            parts.append(fields[field_name])
    return F.concat(*parts)
