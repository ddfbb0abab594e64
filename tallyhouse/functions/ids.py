"""Encode sets of integer ids as bitmasks, one per block of 64 consecutive ids.

Duplicate ids set the same bit, so `bit_or` deduplicates them before a shuffle and `bit_count`
gives the exact distinct count.
"""


def id_block(id_column: str) -> str:
    return f"shiftright({id_column}, 6)"


def id_place(id_column: str) -> str:
    """Return an id's bit offset within its block, from 0 to 63."""
    return f"int({id_column} & 63)"


def id_bit(id_column: str) -> str:
    return f"shiftleft(1L, {id_place(id_column)})"
