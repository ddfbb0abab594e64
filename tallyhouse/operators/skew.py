"""Handle data skew by isolating hot keys, which have too many rows for one task."""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join, with_join_hint
from tallyhouse.sources.scratch import checkpoint


def split_hot_keys(
    df: DataFrame, key: str, more_than: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular rows and hot-key rows; the latter is None if no key is hot.

    A `key` is hot if its row count exceeds `more_than`, and there may be any number of hot keys.
    Their rows are checkpointed, since distributing them across tasks takes several passes.
    """
    hot_keys = checkpoint(
        df.groupBy(key).count().filter(f"count > {more_than}").select(key)
    )
    if not (hot_key_count := hot_keys.count()):
        return df, None
    regular_df, hot_df = (
        lookup_join(df, with_join_hint(hot_keys, hot_key_count), key, how=how).select(
            df.columns
        )
        for how in ("anti", "semi")
    )
    return regular_df, checkpoint(hot_df)
