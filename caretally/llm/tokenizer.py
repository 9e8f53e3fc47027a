"""Byte-level BPE in two stages: splitting texts into pre-tokens, and encoding those as tokens.

Tokens never cross a pre-token boundary, so the expensive second stage runs only once per distinct
pre-token. The output matches the ``tokenizers`` library, which also determines each character's
class. Short pre-tokens are encoded with ``tiktoken``, which is several times faster, if the
vocabulary guarantees that both libraries agree.
"""

import json
import os
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from caretally.llm.tasks import to_list_array, slice_by_bytes, to_python_strings
from caretally.llm.text import CharacterTable, to_code_points, sizes_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

_LETTER, _NUMBER, _SYMBOL, _SPACE = range(4)
# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to their own code point in the vocabulary. The rest are mapped from U+0100 upward.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Rank-based merging takes quadratic time, so longer pre-tokens fall back to ``tokenizers``.
_SHORT_BYTES = 256
# Mixes character classes, so it cannot occur inside a pre-token.
_SEPARATOR = "<0 divider>"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate and broadcast a tokenizer file; tasks pass the value to :func:`load_tokenizer`.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Raises
    ``ValueError`` if the file does not define a plain byte-level BPE.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or "merges" not in config["model"]
        or config["model"].get("dropout")
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE without normalizer and prefix space."
        )
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> "ByteLevelBpe":
    """Return the tokenizer for a JSON definition, cached across tasks on each worker."""
    return ByteLevelBpe(definition)


class ByteLevelBpe:
    """A byte-level BPE tokenizer that recognizes special tokens in the text but never adds any."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._kinds = CharacterTable(self._kind, np.int8)
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = (
            re.compile("|".join(map(re.escape, longest_first)))
            if added_tokens
            else None
        )
        self.id_type = np.dtype(
            "<u2" if self._library.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._by_rank = _build_rank_encoder(
            self._library, json.loads(definition)["model"]
        )

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text losslessly into pre-tokens. A null text yields an empty list."""
        return pa.concat_arrays(
            [
                self._cut(to_python_strings(texts[chunk]))
                for chunk in slice_by_bytes(texts)
            ]
        )

    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token."""
        if self._by_rank is None:
            return self._merge_by_list(pre_tokens)
        is_short = pc.binary_length(pre_tokens).to_numpy() <= _SHORT_BYTES
        if is_short.all():
            return self._merge_by_rank(pre_tokens)
        short_ids = self._merge_by_rank(pre_tokens.filter(is_short))
        all_ids = pa.concat_arrays(
            [short_ids, self._merge_by_list(pre_tokens.filter(~is_short))]
        )
        return all_ids.take(
            np.where(
                is_short, np.cumsum(is_short), len(short_ids) + np.cumsum(~is_short)
            )
            - 1
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        pre_tokens = self.pre_tokens(texts)
        dict_encoded = pre_tokens.values.dictionary_encode()
        id_lists = self.pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.take(pre_tokens.offsets)
        return [ids[start:end] for start, end in pairwise(offsets.to_pylist())]

    def _merge_by_list(self, pre_tokens: pa.Array) -> pa.ListArray:
        texts = to_python_strings(pre_tokens)
        ids = [
            self._library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _merge_by_rank(self, pre_tokens: pa.Array) -> pa.ListArray:
        padded = pa.concat_arrays([pre_tokens.cast(pa.string()), pa.array([""])])
        joined = pc.binary_join(
            to_list_array(padded, np.array([0, len(padded)])), _SEPARATOR
        )
        ids = self._by_rank.encode_to_numpy(joined[0].as_py(), allowed_special="all")
        is_separator = ids == self._by_rank.max_token_value
        sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return to_list_array(
            ids[~is_separator].astype(self.id_type), sizes_to_offsets(sizes)
        )

    def _kind(self, character: str) -> int:
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
            if (
                len(self._library.pre_tokenizer.pre_tokenize_str(example + character))
                == 1
            ):
                return char_class
        return _SPACE

    def _cut(self, texts: list[str]) -> pa.ListArray:
        code_points, offsets = to_code_points(texts)
        special_spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts if self._special else [], offsets)
            for match in self._special.finditer(text)
        ]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[np.array(special_spans, np.int64)] = True
        is_start = _mark_pre_token_starts(
            code_points, self._kinds(code_points), is_boundary
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        char_offsets = np.flatnonzero(is_start)
        data = "".join(texts).encode()
        if len(data) == len(code_points):
            byte_offsets = char_offsets
        else:
            byte_offsets = np.flatnonzero(
                np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
            )[char_offsets]
        buffers = pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)
        pre_tokens = pa.StringArray.from_buffers(len(char_offsets) - 1, *buffers)
        return to_list_array(pre_tokens, np.searchsorted(char_offsets, offsets))


def _build_rank_encoder(tokenizer: Tokenizer, model: dict) -> tiktoken.Encoding | None:
    """Build a tiktoken encoder, which merges any adjacent pair that forms a token, lowest id first.

    This is equivalent to applying the merge list if ids increase in merge order and every token's
    own bytes encode to that token. Returns ``None`` otherwise.
    """
    added_tokens = {
        token.content: id_
        for id_, token in tokenizer.get_added_tokens_decoder().items()
    }
    vocab = {
        token: id_ for token, id_ in model["vocab"].items() if token not in added_tokens
    }
    merge_ids = [
        vocab.get("".join(merge).replace(" ", ""), -1) for merge in model["merges"]
    ]
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {chr(b): b for b in _VISIBLE_BYTES} | {
        chr(256 + n): b for n, b in enumerate(remapped_bytes)
    }
    if (
        model.get("ignore_merges")
        or not char_to_byte.keys() <= vocab.keys()
        or any(prev_id >= next_id for prev_id, next_id in pairwise([-1, *merge_ids]))
        or any(len(tokenizer.model.tokenize(token)) != 1 for token in vocab)
    ):
        return None
    return tiktoken.Encoding(
        "pieces",
        pat_str="(?s).+",
        mergeable_ranks={
            bytes(map(char_to_byte.get, token)): id_ for token, id_ in vocab.items()
        },
        special_tokens=added_tokens
        | {_SEPARATOR: max((vocab | added_tokens).values()) + 1},
    )


def _mark_pre_token_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of pre-token start positions.

    ``is_boundary`` marks positions that no pre-token may cross; the last is the end of the input.
    A pre-token is a run of one character class. The last whitespace character before non-whitespace
    is split from its run, and prefixes the next pre-token if it is a plain space. Contractions are
    separate pre-tokens.
    """
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS if len(apostrophes) else ():
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + len(suffix) + 1] = True
    return is_start
