"""Batch tokenization inside Spark tasks, using a ``tokenizers`` file.

The library encodes about 1 MB per second per core, and spends most of that time on words it has
already seen. Texts are therefore split into pieces at pre-tokenizer boundaries, each worker calls
the library only on cache misses, and numpy reassembles the token ids.
"""

import os
import re
import string
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Operators output token ids as little-endian unsigned 32-bit integers in a binary column.
ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_CALL = 1 << 20

# Each worker has a cache of about 30 MB: a hash table of pieces shorter than _KEY_BYTES, and a pool of their ids.
SLOT_BITS = 19
POOL_IDS = 6 << 20
_KEY_BYTES = 24
_PIECES_PER_BATCH = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio

# This byte never occurs in valid UTF-8. It terminates each text and pads the cache keys.
_END_MARKER = b"\xff"
_KEY_PADDING = np.frombuffer(
    b"".join(
        bytes(size).ljust(_KEY_BYTES, _END_MARKER) for size in range(_KEY_BYTES + 1)
    ),
    np.uint64,
)

_FLAGS = _VISIBLE, _OPENS, _LETTER, _LETTER_LEAD, _LETTER_TAIL, _STOP = (
    1,
    2,
    4,
    8,
    16,
    32,
)
_WHITE_SPACE_LEAD_BYTES = (
    b"\xc2\xe1\xe2\xe3"  # UTF-8 lead bytes of all non-ASCII whitespace
)
_SPLIT_PUNCTUATION = set(string.punctuation) - set(
    "'|<>[]/_"
)  # excluded ones may be part of a contraction or special token
_BYTE_FLAGS = bytes(
    _VISIBLE * (0x20 < byte < 0x7F)
    + _OPENS
    * (
        0x20 < byte < 0x7F
        or (0xC2 <= byte <= 0xF4 and byte not in _WHITE_SPACE_LEAD_BYTES)
    )
    + _LETTER * (chr(byte) in string.ascii_letters)
    + _LETTER_LEAD * (0xC3 <= byte <= 0xC8 or byte in (0xD0, 0xD1))
    + _LETTER_TAIL
    * (
        byte not in "×÷İ".encode()
    )  # two math symbols, and a letter whose lowercase ends in a combining mark
    + _STOP * (chr(byte) in _SPLIT_PUNCTUATION)
    for byte in range(256)
)
_LATIN_AND_CYRILLIC = [
    letter
    for letter in map(chr, chain(range(0x250), range(0x400, 0x480)))
    if letter.isalpha()
]
_PROBE_TEXT = "It's one,  twoFold.\nÉté: 3.5 km Straße?!\n\n  Ende;x \t\n a.b c!\n中文 Да ".encode()


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder that produces the same ids as tokenizing each text whole, followed by ``eos_id``.

    Splitting works for byte-level and word-level pre-tokenizers. If splitting changes the encoding
    of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = eos_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.dtype = np.dtype(
            "<u2"
            if max(eos_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._spelling = _probe_letter_normalization(self._tokenizer)
        self._is_plain_word = re.compile(
            f" ?[a{''.join(map(chr, self._spelling)).strip()}]+"
        ).fullmatch
        # Reserve headroom for one more batch of pieces, so only oversized pieces force the pool to grow.
        self._pool = np.empty(POOL_IDS + _PIECES_PER_BATCH * _KEY_BYTES, self.dtype)
        self._clear()

        split_points = np.union1d(
            np.flatnonzero(_find_safe_split_points(_PROBE_TEXT)), [0, len(_PROBE_TEXT)]
        )
        piecewise_ids = chain.from_iterable(
            self._piece_ids(_PROBE_TEXT[start:end])
            for start, end in zip(split_points, split_points[1:])
        )
        self.cuts_texts = list(piecewise_ids) == self._text_ids(_PROBE_TEXT.decode())

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts, as ``dtype``, and the token count of each text."""
        if not self.cuts_texts:
            ids_per_text = [
                [*self._text_ids(text.decode(errors="replace")), self._end_id]
                for text in texts
            ]
            return np.fromiter(chain.from_iterable(ids_per_text), self.dtype), np.array(
                [len(ids) for ids in ids_per_text]
            )

        data = _END_MARKER.join([*texts, bytes(_KEY_BYTES)])
        ends = np.cumsum([len(text) + 1 for text in texts])
        is_split_point = _find_safe_split_points(data)
        is_split_point[0] = is_split_point[ends - 1] = is_split_point[ends] = True
        split_points = np.flatnonzero(is_split_point)
        batches = (
            split_points[start : start + _PIECES_PER_BATCH + 1]
            for start in range(0, len(split_points) - 1, _PIECES_PER_BATCH)
        )
        ids, counts = map(
            np.concatenate,
            zip(*(self._encode_pieces(data, batch) for batch in batches), strict=True),
        )
        return ids, np.diff(
            np.cumsum(counts)[np.searchsorted(split_points, ends) - 1], prepend=0
        )

    def _clear(self) -> None:
        """Reset the cache. Each slot holds a key in three 64-bit words, then the packed pool offset and id count."""
        self._slots, self._used = np.zeros((1 << SLOT_BITS, 4), np.uint64), 0

    def _encode_pieces(
        self, data: bytes, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._used > POOL_IDS:
            self._clear()
        sizes = np.minimum(np.diff(split_points), _KEY_BYTES)
        keys = np.ndarray(len(data) - _KEY_BYTES, f"V{_KEY_BYTES}", data, strides=1)[
            split_points[:-1]
        ]
        keys = keys.view(np.uint64).reshape(-1, 3) | _KEY_PADDING.reshape(-1, 3).take(
            sizes, axis=0
        )
        hashes = np.uint64(0)
        for word in keys.T:
            hashes = (hashes ^ (hashes >> 32) ^ word) * _HASH_MULTIPLIER
        slots = (hashes >> (64 - SLOT_BITS)).astype(np.intp)

        entries = self._slots.take(slots, axis=0)
        key_diff = (
            (entries[:, 0] ^ keys[:, 0])
            | (entries[:, 1] ^ keys[:, 1])
            | (entries[:, 2] ^ keys[:, 2])
        )
        misses = np.flatnonzero((key_diff != 0) | (sizes == _KEY_BYTES))
        pieces = [
            data[start:end]
            for start, end in zip(
                split_points[misses].tolist(), split_points[misses + 1].tolist()
            )
        ]
        self._slots[slots[misses]] = entries[misses] = np.column_stack(
            [keys[misses], self._pooled(pieces)]
        )

        offsets = (entries[:, 3] >> 32).astype(np.intp)
        counts = (entries[:, 3] & 0xFFFFFFFF).astype(np.intp)
        ends = np.cumsum(counts)
        return (
            self._pool.take(
                np.repeat(offsets + counts - ends, counts) + np.arange(ends[-1])
            ),
            counts,
        )

    def _pooled(self, pieces: list[bytes]) -> np.ndarray:
        """Append the token ids of ``pieces`` to the pool, and return each piece's offset and count packed in a uint64."""
        locations, new_ids = dict.fromkeys(pieces), []
        for piece in locations:
            ids = self._piece_ids(piece)
            locations[piece] = (self._used + len(new_ids)) << 32 | len(ids)
            new_ids += ids
        if (required_size := self._used + len(new_ids)) > len(self._pool):
            self._pool = np.pad(self._pool, (0, required_size - len(self._pool)))
        self._pool[self._used : required_size], self._used = new_ids, required_size
        return np.fromiter(map(locations.get, pieces), np.uint64, len(pieces))

    def _piece_ids(self, piece: bytes) -> list[int]:
        """Encode one piece. Plain-letter words go straight to the tokenizer's model, which is three times as fast."""
        if self._is_plain_word(text := piece.decode(errors="replace")):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return [self._end_id] if piece == _END_MARKER else self._text_ids(text)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class SharedEncoder:
    """Broadcasts a tokenizer file to the executors, where each Python worker reuses one encoder across tasks."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, eos_id: int):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self.dtype = Encoder(tokenizer_json, eos_id).dtype
        self._shared = spark.sparkContext.broadcast(
            {"arguments": (tokenizer_json, eos_id)}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(*worker_state["arguments"])
        return worker_state["encoder"].encode(texts.to_pylist())


def _probe_letter_normalization(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a ``str.translate`` table that reproduces the output of the normalizer and pre-tokenizer.

    Covers a leading space and each Latin or Cyrillic letter that does not split a word.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    words_by_letter = {
        letter: pre_tokenize(f"a{letter}a") for letter in _LATIN_AND_CYRILLIC
    }
    translation_table = {
        ord(letter): words[0][1:-1]
        for letter, words in words_by_letter.items()
        if len(words) == 1
    }
    return translation_table | {ord(" "): pre_tokenize(" a")[-1][:-1]}


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Mark the offsets before a word's leading space, between a letter and punctuation, and after a single newline."""
    byte_values = np.frombuffer(data, np.uint8)
    flags = np.frombuffer(data.translate(_BYTE_FLAGS), np.uint8)
    (
        is_visible,
        can_start_word,
        is_letter,
        is_letter_lead,
        is_letter_tail,
        is_punctuation,
    ) = (flags & flag > 0 for flag in _FLAGS)
    is_letter[1:] |= is_letter_lead[:-1] & is_letter_tail[1:]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] |= (byte_values[:-1] == ord(" ")) & can_start_word[1:]
    is_split_point[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_split_point[2:-1] |= (
        is_visible[:-2] & (byte_values[1:-1] == ord("\n")) & can_start_word[2:]
    )
    return is_split_point
