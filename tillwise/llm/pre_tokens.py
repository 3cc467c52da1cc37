"""Split texts into pre-tokens at the same boundaries as consumers of a ``.tiktoken`` file.

Split patterns use the Unicode letter and number categories, which grow with each Unicode version.
If ``regex`` supports a newer version than ``tiktoken``, the added characters must still be treated
as unassigned. Otherwise, token IDs would differ between training and serving.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# A noncharacter, which no version of Unicode will assign.
_UNASSIGNED = "\uffff"


def get_newer_unicode_chars() -> str:
    """Return the characters that are assigned in ``regex`` but still unassigned in ``tiktoken``."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    assigned_chars = regex.sub(
        r"\p{Cn}+", "", code_points.tobytes().decode("utf-32-le")
    )
    # With no merges, the token IDs are just the UTF-8 bytes of the matched text.
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(assigned_chars)).decode()


class PreTokenizer:
    """Regex pre-tokenizer that treats characters from :func:`get_newer_unicode_chars` as unassigned."""

    def __init__(self, pattern: str) -> None:
        newer_chars = get_newer_unicode_chars()
        self._pattern = regex.compile(pattern)
        self._any_later = f"[{newer_chars}{_UNASSIGNED}]"
        self._masks = dict.fromkeys(map(ord, newer_chars), _UNASSIGNED)

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the list of pre-tokens for each text."""
        has_newer_chars = pc.match_substring_regex(texts, self._any_later).to_pylist()
        for value, needs_mask in zip(texts, has_newer_chars, strict=True):
            text = value.as_py()
            if needs_mask:
                matches = self._pattern.finditer(text.translate(self._masks))
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text)
