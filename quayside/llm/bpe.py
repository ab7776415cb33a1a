"""Encode and decode text with a byte-level BPE vocabulary.

Token ids match those of the tokenizers library, without added special tokens, truncation or
padding. They are stored in a binary column as little-endian unsigned 32-bit integers, the format
used by training files, and can be read with ``numpy.frombuffer(ids, "<u4")``. Rows are processed
independently, so there is no shuffle; only the vocabulary is broadcast.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from quayside.llm.batches import Texts, add_columns, lengths_to_offsets
from quayside.llm.merge_tree import EMPTY_SLOT, Merges, merge_pieces
from quayside.llm.pretokenize import character_classes, find_piece_boundaries
from quayside.llm.sharing import broadcast_model

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model.

    Attributes:
        tokens: The bytes of each token, indexed by token id.
        byte_ids: The token id of each single byte.
        added: The ids of the added tokens, which are matched before pre-tokenization.
        classes: The character class of each code point, used for pre-tokenization.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    added: dict[bytes, int]
    classes: np.ndarray

    def encode(self, texts: Texts) -> Texts:
        """Encode each text to packed token ids. Texts must be valid UTF-8."""
        longest_first = sorted(self.added, key=len, reverse=True)
        added_pattern = (
            re.compile(b"|".join(map(re.escape, longest_first))) if self.added else None
        )
        boundaries = find_piece_boundaries(texts, self.classes, added_pattern)
        pieces = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        ids = Texts.of(
            self._encode_pieces(pieces.dictionary).to_arrow().take(pieces.indices)
        )
        return Texts(ids.data, ids.offsets[np.searchsorted(boundaries, texts.offsets)])

    def decode(self, packed_ids: Texts) -> list[str]:
        """Decode each sequence of packed token ids to text."""
        # Map out-of-range ids to the last entry of ``tokens``, which is empty.
        ids = np.minimum(packed_ids.data.view(ID_TYPE), len(self.tokens) - 1)
        token_bytes = Texts.of(self.tokens.take(ids))
        texts = Texts(
            token_bytes.data,
            token_bytes.offsets[packed_ids.offsets // ID_TYPE.itemsize],
        )
        return [text.decode(errors="replace") for text in texts.to_arrow().to_pylist()]

    def _encode_pieces(self, unique_pieces: pa.Array) -> Texts:
        pieces = Texts.of(unique_pieces)
        symbols = merge_pieces(self.byte_ids[pieces.data], pieces.offsets, self.merges)
        for content, token_id in self.added.items():
            if (
                index := pc.index(
                    unique_pieces, pa.scalar(content, unique_pieces.type)
                ).as_py()
            ) >= 0:
                symbols[pieces.offsets[index] : pieces.offsets[index + 1]] = EMPTY_SLOT
                symbols[pieces.offsets[index]] = token_id
        is_token = symbols != EMPTY_SLOT
        return pack_ids(symbols[is_token], lengths_to_offsets(is_token)[pieces.offsets])


def pack_ids(
    ids: np.ndarray, offsets: np.ndarray, id_type: np.dtype = ID_TYPE
) -> Texts:
    """Serialize each sequence ``ids[offsets[i]:offsets[i + 1]]`` to bytes."""
    return Texts(ids.astype(id_type).view(np.uint8), offsets * id_type.itemsize)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizers JSON file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The file is read only on the driver.

    Raises:
        ValueError: If the file does not describe a plain byte-level BPE tokenizer.
    """
    return _read_vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of the full ``text``.

    Null or empty text produces no ids. An added token's string is encoded as that token's id.
    Invalid UTF-8 is replaced with U+FFFD before encoding.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [broadcast_vocab.value.encode(Texts.of(batch["text"])).to_arrow()]

    return add_columns(sanitize_utf8(docs), encode_batch, "ids binary")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of the packed ``ids``, including special tokens.

    Null decodes to an empty string and unknown ids are skipped. Invalid UTF-8, e.g. from a sequence
    truncated mid-character, is replaced with U+FFFD.
    """
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [broadcast_vocab.value.decode(Texts.of(batch["ids"]))]

    return add_columns(df, decode_batch, "decoded string", sized_by="ids")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, to check for a lossless round trip."""
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        ids = broadcast_vocab.value.encode(Texts.of(batch["text"]))
        return [ids.to_arrow(), broadcast_vocab.value.decode(ids)]

    return add_columns(
        sanitize_utf8(docs), round_trip_batch, "ids binary, decoded string"
    )


def sanitize_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in ``text`` with U+FFFD."""
    return docs.withColumn("text", make_valid_utf8("text"))


@lru_cache(maxsize=4)
def _read_vocabulary(path: Path) -> Vocabulary:
    config = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    ids = config["model"]["vocab"]
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    alphabet = _byte_alphabet()
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {token_id: content for content, token_id in added_tokens.items()}
    for token, token_id in ids.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(char_to_byte[char] for char in token)
    return Vocabulary(
        tokens=pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        ),
        byte_ids=np.array([ids[char] for char in alphabet]),
        merges=Merges.of(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        ),
        added=added_tokens,
        classes=character_classes(),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in options)
        and not any(
            token.get(flag) for token in config["added_tokens"] for flag in match_flags
        )
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 on."""
    fallback_codes = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if is_visible else next(fallback_codes))
        for byte, is_visible in enumerate(visible)
    ]
