"""Reading the input tables and reading and writing the stored layer tables."""

from quotelake.sources.layers import (
    append_bronze,
    overwrite_silver,
    publish_gold,
    read_layer,
    replace_silver_partitions,
    write_layer,
)
from quotelake.sources.tables import read_responses, read_table

__all__ = [
    "append_bronze",
    "overwrite_silver",
    "publish_gold",
    "read_layer",
    "read_responses",
    "read_table",
    "replace_silver_partitions",
    "write_layer",
]
