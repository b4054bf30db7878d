"""Line pricing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total_price(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """``price * quantity`` as a double, unrounded.

    Null when either side is null, NaN for a NaN price, negative for returns.
    """
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return (price.cast("double") * quantity.cast("double")).alias("total_price")


def with_total_price(df: DataFrame, price: str = "price", quantity: str = "quantity",
                     name: str = "total_price") -> DataFrame:
    """Append ``name = price * quantity``; every row is kept."""
    return df.withColumn(name, total_price(price, quantity))
