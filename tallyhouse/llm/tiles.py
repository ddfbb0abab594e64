"""Partition a cross join into a grid of bounded tiles, with each row pair in exactly one tile."""


def tiles_of_row(key: str, height: int | str, width: int | str) -> str:
    """Build SQL for the tile ids in the grid row that `key` hashes to."""
    first_tile = f"pmod(xxhash64({key}), {height}) * {width}"
    return f"sequence({first_tile}, {first_tile} + {width} - 1)"


def tiles_of_column(key: str, height: int | str, width: int | str) -> str:
    """Build SQL for the tile ids in the grid column that `key` hashes to, one per grid row."""
    return f"sequence(pmod(xxhash64({key}), {width}), bigint({height}) * {width} - 1, {width})"
