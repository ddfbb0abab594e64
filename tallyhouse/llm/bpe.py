"""Byte-level BPE encoding and decoding with a published vocabulary in `tokenizer.json` form.

Neither direction shuffles. Within a megabyte of text each distinct piece is merged only once.
"""

import json
import re
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import from_list_array, to_list_array
from tallyhouse.llm.columns import broadcast_model, valid_text, with_arrow_columns
from tallyhouse.llm.merge_tree import TOMBSTONE, MergeRules
from tallyhouse.llm.pieces import build_character_classes, find_pretoken_boundaries
from tallyhouse.llm.texts import TextBytes, split_batch

# Vocabulary files map these bytes to themselves and the rest to successive code points from U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_BATCH_BYTES = 2**20


class ByteBpe:
    """Byte-level BPE tokenizer. Added tokens, such as end-of-text, are matched in the input."""

    def __init__(self, config: dict, kinds: np.ndarray):
        _check_supported(config)
        escapes = map(chr, count(0x100))
        alphabet = [
            chr(byte) if byte in _PRINTABLE_BYTES else next(escapes)
            for byte in range(256)
        ]
        to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )

        self._kinds = kinds
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._rules = MergeRules([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            vocab[token]: token.translate(to_byte).encode("latin-1") for token in vocab
        }
        id_to_bytes |= {token_id: token for token, token_id in self._added.items()}
        # The last entry is an empty sentinel for out-of-vocabulary IDs.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = TextBytes.of(texts)
        added = self._find_added(data, offsets)
        bounds = find_pretoken_boundaries(
            TextBytes(data, np.union1d(offsets, added)), self._kinds
        )
        for start, end in added:
            bounds[start + 1 : end] = False
        bounds = np.flatnonzero(bounds)

        pretokens = TextBytes(data, bounds).to_arrow().dictionary_encode()
        distinct = TextBytes.of(pretokens.dictionary)
        dict_indices = pretokens.indices.to_numpy()
        symbols = self._byte_ids.take(distinct.data)
        for index in np.unique(dict_indices[np.searchsorted(bounds, added[:, 0])]):
            start, end = distinct.offsets[index : index + 2]
            symbols[start:end] = TOMBSTONE
            symbols[start] = self._added[distinct.data[start:end].tobytes()]

        tokens = to_list_array(*self._rules.apply(symbols, distinct.offsets))
        ids, pretoken_offsets = from_list_array(tokens.take(dict_indices))
        return to_list_array(ids, pretoken_offsets[np.searchsorted(bounds, offsets)])

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        ids, offsets = from_list_array(token_ids)
        unknown_id = len(self._spellings) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, token_offsets = TextBytes.of(self._spellings.take(ids))
        texts = TextBytes(data, token_offsets[offsets]).to_arrow().to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _find_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the (start, end) span of each added token, using leftmost-longest matching."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        )
        text_spans = (
            zip(offsets[:-1].tolist(), offsets[1:].tolist()) if self._added else ()
        )
        spans = [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def load_tokenizer(path: str) -> ByteBpe:
    """Load a tokenizer from a file on the driver. Executors receive it by broadcast."""
    return ByteBpe(
        json.loads(Path(path).read_text(encoding="utf-8")), build_character_classes()
    )


def encode(docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text") -> DataFrame:
    """Add `token_ids` without extra tokens, truncation or padding. Null text yields no tokens."""
    bc_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def run(texts: pa.Array) -> Iterator[list]:
        return (
            [bc_tokenizer.value.encode(chunk)]
            for chunk in split_batch(texts, _BATCH_BYTES)
        )

    return with_arrow_columns(docs, valid_text(text_col), run, "token_ids array<int>")


def decode(df: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids") -> DataFrame:
    """Decode each row's token IDs, including added tokens, into a `decoded` column.

    A null list decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    bc_tokenizer = broadcast_model(df.sparkSession, tokenizer)

    def run(token_ids: pa.Array) -> Iterator[list]:
        return ([bc_tokenizer.value.decode(chunk)] for chunk in split_batch(token_ids))

    return with_arrow_columns(df, F.col(ids_col), run, "decoded string")


def round_trip(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in one UDF to avoid sending the IDs to the JVM and back."""
    bc_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def run(texts: pa.Array) -> Iterator[list]:
        for ids in map(bc_tokenizer.value.encode, split_batch(texts, _BATCH_BYTES)):
            yield [ids, bc_tokenizer.value.decode(ids)]

    return with_arrow_columns(
        docs, valid_text(text_col), run, "token_ids array<int>, decoded string"
    )


def _check_supported(config: dict) -> None:
    """Reject unsupported options, since ignoring them would produce incorrect token IDs."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normaliser, is supported"
        )
