"""Conversion between submitted symbols and the trading pairs used to price them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackrecord.functions.numbers import as_column


def pair_name(symbol: Column | str, quote: str) -> Column:
    """Return the trading pair name that a symbol's bars are keyed by."""
    return F.concat(symbol, F.lit(quote))


def base_symbol(pair: Column | str, quote: str) -> Column:
    """Strip one ``quote`` suffix from the pair name, or return null if the pair has a different quote currency."""
    pair = as_column(pair)
    return F.when(pair.endswith(quote), F.left(pair, F.length(pair) - len(quote)))
