"""Parse JSON documents that are one object keyed by an identifier.

``{"USD": {"name": ...}, "EUR": {...}}`` becomes one row per key. The outer
object is read as a string map so that one odd inner value cannot void the
whole document; each inner object is then parsed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields of a landed currency entry and their types.
CURRENCY_FIELDS = "name string, name_plural string, symbol string, symbol_native string, " \
    "decimal_digits bigint, rounding double, code string"


def is_json_object(body: str = "body"):
    """Whether a text column holds one JSON object (``{}`` included)."""
    return F.from_json(F.col(body), "map<string,string>").isNotNull()


def keyed_rows(docs: DataFrame, body: str, key_name: str, fields_ddl: str, keep=()) -> DataFrame:
    """One row per top-level key of every document that is a JSON object.

    ``key_name`` receives the key exactly as written; the named fields come
    from the key's inner object and are NULL when missing, JSON null or when
    the inner object is empty. Documents that are not objects give no rows
    (see :func:`is_json_object` to set them aside).
    """
    outer = F.from_json(F.col(body), "map<string,string>")
    exploded = docs.select(*keep, F.explode(outer).alias(key_name, "_inner"))
    inner = F.from_json(F.col("_inner"), fields_ddl)
    names = [f.strip().split(" ")[0] for f in fields_ddl.split(",")]
    return exploded.select(*keep, key_name, *[inner[n].alias(n) for n in names])
