"""A workbook's shared string table, kept compressed in memory while its sheet is read."""

import zlib
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched

# Spreadsheet programs index strings by first use, so frequently used strings have low indices.
_MAX_UNCOMPRESSED_BYTES = 2**21
_BYTES_PER_OBJECT = 64

_STRINGS_PER_BLOCK = 64
_MAX_CACHED_BLOCKS = 256

# NUL is invalid in XML, so it cannot appear in a shared string.
_SEPARATOR = "\x00"


class SharedStrings:
    """String lookup by index. The first 2 MB are uncompressed; the rest are stored in zlib blocks.

    Memory usage is roughly the table's compressed size in the file, plus those 2 MB and an LRU
    cache of decompressed blocks holding up to 16,384 strings.
    """

    def __init__(self, strings: Iterable[str]):
        strings, n_bytes = iter(strings), 0
        self._plain: list[str] = []
        while (
            n_bytes < _MAX_UNCOMPRESSED_BYTES
            and (text := next(strings, None)) is not None
        ):
            self._plain.append(text)
            n_bytes += len(text) + _BYTES_PER_OBJECT
        compressed_blocks = [
            zlib.compress(_SEPARATOR.join(block).encode(), 1)
            for block in batched(strings, _STRINGS_PER_BLOCK)
        ]
        self._block = lru_cache(_MAX_CACHED_BLOCKS)(
            lambda index: zlib.decompress(compressed_blocks[index])
            .decode()
            .split(_SEPARATOR)
        )

    def __getitem__(self, index: int) -> str:
        if index < 0:
            raise IndexError(f"no shared string has the number {index}")
        if index < len(self._plain):
            return self._plain[index]
        block_index, offset = divmod(index - len(self._plain), _STRINGS_PER_BLOCK)
        return self._block(block_index)[offset]
