"""Pre-tokenization: split texts into the words within which BPE merges apply."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

from pressgauge.llm.batches import SLICE_BYTES

# The pre-tokenization regex used by the published 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code point ranges of the letters and numbers added after Unicode 16, the version that tiktoken supports.
POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# A noncharacter, which no Unicode version will ever assign.
UNASSIGNED_CHAR = "\uffff"


def split_texts(texts: pa.Array, pattern: str) -> Iterator[Iterable[str]]:
    """Yield the matches of ``pattern`` in each text, using the Unicode 16 definitions of letters and numbers.

    Newer characters are treated as unassigned, so the token ids match those of the model's own tokenizer.
    """
    compiled = regex.compile(pattern)
    escaped_ranges = regex.sub(r"\w+", r"\\x{\g<0>}", POST_UNICODE_16_RANGES).split()
    masked_texts = pc.replace_substring_regex(
        texts, f"[{''.join(escaped_ranges)}]", UNASSIGNED_CHAR
    )
    masked_texts = pc.if_else(pc.equal(masked_texts, texts), None, masked_texts)
    for text, masked in zip(texts.to_pylist(), masked_texts.to_pylist()):
        # findall is faster, but its result takes many times the memory of the text.
        if masked is None and len(text) <= SLICE_BYTES and not compiled.groups:
            yield compiled.findall(text)
        else:
            yield _slice_by_matches(text, compiled.finditer(masked or text))


def _slice_by_matches(text: str, matches: Iterable["regex.Match"]) -> Iterator[str]:
    return (text[match.start() : match.end()] for match in matches)
