"""Encode texts with a SentencePiece model and map its token ids to bytes."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from quayside.llm.batches import Texts, lengths_to_offsets
from quayside.llm.bpe import ID_TYPE, pack_ids

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model that prepends a space to each text.

    Attributes:
        tokens: The bytes of each token, indexed by id.
        by_word: True if no piece spans a word and the following space, so each distinct word in a
            batch of texts only needs to be encoded once.
    """

    serialized: bytes
    tokens: pa.Array
    by_word: bool

    def encode(self, texts: Texts) -> Texts:
        """Return each text's packed ids. Texts must be valid UTF-8 and have the leading space."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self.by_word:
            is_space = texts.data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
            # Don't split off a trailing space: it would become an empty text, which gets no prefix.
            is_boundary[texts.offsets[1:] - 1] = False
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
        unprefixed_words = [
            word[1:] for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_lists = self._processor.encode(unprefixed_words, num_threads=1)
        flat_ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        distinct_encodings = pack_ids(
            flat_ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        )
        ids = Texts.of(distinct_encodings.to_arrow().take(words.indices))
        return Texts(
            ids.data, ids.offsets[np.searchsorted(word_offsets, texts.offsets)]
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The file is only read on the driver.
    """
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = SentencePieceProcessor(model_proto=serialized)
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]
    by_word = not any(b" " in token.lstrip(b" ") for token in tokens)
    return PieceModel(serialized, pa.array(tokens, pa.large_binary()), by_word)
