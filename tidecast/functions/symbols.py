"""Symbol rules shared by ingestion and the symbol list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The suffix the quote vendor gives listings of the Brazilian exchange.
B3_SUFFIX = ".SA"


def bare_symbol(symbol: Column) -> Column:
    """Series key of a typed or vendor symbol: trimmed, upper-cased, one trailing ".SA" removed."""
    trimmed = F.regexp_replace(symbol, r"^\s+|\s+$", "")
    return F.regexp_replace(F.upper(trimmed), r"\.SA$", "")


def vendor_ticker(symbol: Column, vendor_suffix: Column) -> Column:
    """The symbol requested at the vendor: the bare symbol plus the listing's suffix, if any."""
    bare = bare_symbol(symbol)
    return F.when(vendor_suffix.isNull(), bare).otherwise(F.concat(bare, vendor_suffix))


def suffixed_unless(symbol: Column, exempt: list[str], suffix: str = B3_SUFFIX) -> Column:
    """The fixed-list form of the rule: append ``suffix`` unless the symbol is in ``exempt``."""
    return F.when(symbol.isin(*exempt), symbol).otherwise(F.concat(symbol, F.lit(suffix)))
