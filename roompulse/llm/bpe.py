"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

The merges in a ``tokenizer.json`` are compiled once into a ``TokenAutomaton``. Tasks split texts into words and
run the automaton once per distinct word in a slice. There is no shuffle, and executors do not need the file.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from tokenizers import Tokenizer

from roompulse.llm.arrays import (
    to_list_array,
    make_batched_udf,
    clean_text,
    flat_map,
    get_offsets,
    slices,
)
from roompulse.llm.automaton import TokenAutomaton
from roompulse.llm.frames import output_columns

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
)

# Normalizer and pre-tokenizer config used by lowercase vocabularies that drop whitespace.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(path: str) -> "BpeTokenizer":
    """Load a tokenizer from a ``tokenizer.json`` file."""
    return _compile_tokenizer(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=2)
def _compile_tokenizer(description: str) -> "BpeTokenizer":
    return BpeTokenizer(json.loads(description))


class BpeTokenizer:
    """A byte-level BPE tokenizer. Does not add special tokens, truncate or pad."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = [token for token in model["vocab"] if token not in added_tokens]
        token_index = {token: index for index, token in enumerate(tokens)}
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        token_bytes = [_token_to_bytes(token.removesuffix(suffix)) for token in tokens]
        if sum(len(value) == 1 for value in token_bytes) != (512 if suffix else 256):
            raise ValueError("The vocabulary must have a token for every byte.")

        self.automaton = TokenAutomaton(
            token_bytes,
            [
                (token_index[left], token_index[right], token_index[left + right])
                for left, right in merge_pairs
            ],
            [token.endswith(suffix) for token in tokens] if suffix else None,
        )
        self._ids = pa.array([model["vocab"][token] for token in tokens], pa.int32())
        self._added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )
        self._splitter = _PreTokenizer(spec, list(added_tokens))
        self._printer = _TokenDecoder(
            model["vocab"], added_tokens, as_bytes=spec["decoder"] is not None
        )

    def tokenize(self, documents: DataFrame, round_trip: bool = False) -> DataFrame:
        """Replace ``text`` with its token ``ids``, without truncation. Null and empty texts give an empty array.

        ``round_trip`` also decodes the ids into ``decoded``, in the same Python pass. Other columns are
        preserved unless their names collide with the output columns.
        """
        new_types = {
            "ids": ArrayType(IntegerType()),
            **({"decoded": StringType()} if round_trip else {}),
        }
        # Pack passthrough columns into one struct so any column name is safe, with placeholders for the outputs.
        row = struct(
            *output_columns(documents.drop("text", *new_types)),
            *[lit(0).alias(c) for c in new_types],
        )
        input_df = documents.select(row.alias("row"), clean_text("text").alias("text"))

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slices(batch["text"]):
                    ids = self.encode_array(batch["text"][row_slice])
                    decoded = (
                        {"decoded": self._printer.print(ids)} if round_trip else {}
                    )
                    yield pa.record_batch(
                        {"row": batch["row"][row_slice], "ids": ids, **decoded}
                    )

        encoded_df = input_df.mapInArrow(
            encode,
            StructType(
                [input_df.schema["row"], *starmap(StructField, new_types.items())]
            ),
        )
        output_row = reduce(
            lambda acc, name: acc.withField(name, col(name)), new_types, col("row")
        )
        return encoded_df.select(output_row.alias("row")).select("row.*")

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text, including special tokens. Skips null and unknown ids; a null array gives empty text."""
        return make_batched_udf(self._printer.print, "string")(ids)

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of non-null texts to token ids, for use inside tasks."""
        chunks = self._splitter.chunks(texts.cast(pa.string()))
        return flat_map(
            chunks,
            lambda unique_chunks: flat_map(
                self._splitter.words(unique_chunks), self._encode_words
            ),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        token_indices = self.automaton.encode(words)
        ids = to_list_array(
            self._ids.take(token_indices.flatten()), get_offsets(token_indices)
        )
        added_idx = pc.index_in(words, self._splitter.added_words)
        return (
            ids
            if added_idx.null_count == len(words)
            else pc.coalesce(self._added_ids.take(added_idx), ids)
        )


class _PreTokenizer:
    """Splits texts into words with the configured normalizer and pre-tokenizer. Merges never cross words."""

    def __init__(self, spec: dict, added_tokens: list[str]):
        tokenizer = Tokenizer.from_str(
            json.dumps({**spec, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self.added_words = pa.array(
            [_mark_added_token(token) for token in added_tokens], pa.binary()
        )
        self._has_bare_words = (
            (spec["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"[<\[]\S*", token) for token in added_tokens)
        )

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks that can be pre-tokenized independently."""
        return (
            pc.ascii_split_whitespace(texts)
            if self._has_bare_words
            else to_list_array(texts, np.arange(len(texts) + 1))
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words, returned as bytes. Some words may be empty."""
        if not self._has_bare_words:
            return self._split_each(chunks)
        # Fast path: leading Latin letters form a word when followed by ASCII or the end of the chunk.
        # This leaves little text for the per-chunk fallback.
        suffixes = pc.utf8_ltrim(chunks, _LATIN_LETTERS)
        suffixes = pc.if_else(
            pc.string_is_ascii(pc.utf8_slice_codeunits(suffixes, 0, 1)),
            suffixes,
            chunks,
        )
        starts = get_offsets(chunks)
        bounds = np.insert(
            starts,
            np.arange(1, len(starts)),
            starts[1:] - np.diff(get_offsets(suffixes)),
        ).astype(np.int32)
        joined = pc.binary_join(to_list_array(chunks, [0, len(chunks)]), "")
        segments = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), joined.buffers()[2]
        )
        prefixes = pc.utf8_lower(segments[::2]).cast(pa.binary())

        suffix_words = flat_map(
            to_list_array(suffixes, np.arange(len(suffixes) + 1)), self._split_each
        )
        offsets = get_offsets(suffix_words)
        order = np.insert(
            np.arange(offsets[-1]) + len(prefixes),
            offsets[:-1],
            np.arange(len(prefixes)),
        )
        return to_list_array(
            pa.concat_arrays([prefixes, suffix_words.flatten()]).take(order),
            offsets + np.arange(len(offsets)),
        )

    def _split_each(self, chunks: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._split(chunk) for chunk in chunks.to_pylist()], pa.list_(pa.binary())
        )

    def _split(self, chunk: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._added.split(chunk)):
            if index % 2:
                words.append(_mark_added_token(part))
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words


class _TokenDecoder:
    """Decodes ids by concatenating token bytes, or by joining tokens with spaces if no decoder is configured."""

    def __init__(
        self, vocabulary: dict[str, int], added_tokens: dict[str, int], as_bytes: bool
    ):
        token_bytes = [None] * (max([*vocabulary.values(), *added_tokens.values()]) + 2)
        for token, token_id in {**vocabulary, **added_tokens}.items():
            token_bytes[token_id] = (
                _token_to_bytes(token)
                if as_bytes and token not in added_tokens
                else token.encode()
            )
        self._known = np.array([value is not None for value in token_bytes])
        self._labels = pa.array([value or b"" for value in token_bytes], pa.binary())
        self._as_bytes = as_bytes

    def print(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy().clip(-1, len(self._known) - 1)
        offsets = get_offsets(ids)
        unknown = np.flatnonzero(~self._known[flat_ids])
        tokens = to_list_array(
            self._labels.take(np.delete(flat_ids, unknown)),
            offsets - np.searchsorted(unknown, offsets),
        )
        if not self._as_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")


def _mark_added_token(added_token: str) -> bytes:
    """Prefix an added token with 0xFF, which never occurs in UTF-8, so it cannot collide with a regular word."""
    return b"\xff" + added_token.encode()


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("Only byte-level BPE tokenizers are supported.")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        spec["normalizer"]
    )
    unsupported += [
        flag for flag in flags if any(token[flag] for token in spec["added_tokens"])
    ]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(spec["decoder"]["type"])
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(unsupported)}.")
