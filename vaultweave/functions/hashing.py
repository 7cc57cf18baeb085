"""Hash keys and change fingerprints as Spark column expressions.

Every hash is the 16-byte MD5 digest of UTF-8 text, kept as ``binary``:

* hub key: the decimal text of the business key, with no padding or prefix;
* link key: the upper-case hex of each parent key joined by ``SEP``, then the
  decimal text of any dependent key (a line number); parent order matters and
  any NULL part makes the whole key NULL;
* hashdiff: the text of each attribute, NULL written as ``''``, joined by
  ``SEP``.  NULL and ``''`` therefore hash alike, and a separator inside a
  value is not escaped.

The text of a value is its canonical form: doubles with exactly two decimals
and no exponent, dates as ``yyyy-mm-dd``, integers in decimal and strings as
they are (no trim, case folding or Unicode normalisation).

All expressions are built-in Spark functions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator between the parts of a link key and of a hashdiff.
SEP = "|"

# Doubles are hashed through a fixed-point decimal with this many decimals.
MONEY_SCALE = 2


def digest(text: Column) -> Column:
    """16-byte MD5 of the UTF-8 bytes of ``text`` (NULL stays NULL)."""
    return F.unhex(F.md5(text))


def canonical_text(col: Column, data_type: T.DataType) -> Column:
    """The text a value is hashed as, given its Spark type."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.cast(T.DecimalType(38, MONEY_SCALE)).cast("string")
    if isinstance(data_type, T.DecimalType):
        return col.cast(T.DecimalType(38, MONEY_SCALE)).cast("string")
    if isinstance(data_type, T.StringType):
        return col
    return col.cast("string")


def hub_key(business_key: Column) -> Column:
    """Hash key of one business key: MD5 of its decimal text."""
    return digest(business_key.cast("string"))


def link_key(parents: Iterable[Column], dependent: Iterable[Column] = ()) -> Column:
    """Hash key of an ordered list of parent hash keys and dependent keys."""
    parts: list[Column] = [F.hex(p) for p in parents]
    parts += [d.cast("string") for d in dependent]
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(SEP))
        pieces.append(part)
    return digest(F.concat(*pieces))


def hashdiff(attributes: Iterable[str], types: Mapping[str, T.DataType]) -> Column:
    """Change fingerprint of the named attributes, in the given order."""
    texts = [F.coalesce(canonical_text(F.col(a), types[a]), F.lit("")) for a in attributes]
    if len(texts) == 1:
        return digest(texts[0])
    return digest(F.concat_ws(SEP, *texts))
