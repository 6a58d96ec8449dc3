"""Pre-tokenization: split text into the character sequences within which BPE merges bytes."""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# Split patterns for the two supported tokenizer types.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Expected normalizer and pre-tokenizer steps for each tokenizer type.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


@dataclass(frozen=True)
class PreTokenizer:
    """Pre-tokenizer matching the `tokenizers` library. Each special token is its own pre-token."""

    pattern: str
    lower_case: bool
    specials: tuple[str, ...] = ()

    @classmethod
    def from_config(cls, config: dict) -> "PreTokenizer":
        """Build from a parsed tokenizer file. Raise ValueError for unsupported steps or tokens."""
        steps = _normalise_steps(config["normalizer"]) + _normalise_steps(
            config["pre_tokenizer"]
        )
        if steps not in (_BYTE_LEVEL_STEPS, _WORD_STEPS):
            raise ValueError(f"These tokenizer steps are not supported: {steps}")
        is_word_level = steps == _WORD_STEPS
        pattern = WORD_PATTERN if is_word_level else BYTE_LEVEL_PATTERN
        for token in config["added_tokens"]:
            options = (
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            )
            if any(options) or regex.fullmatch(pattern, token["content"]):
                raise ValueError(f"This added token is not supported: {token}")
        return cls(
            pattern,
            is_word_level,
            tuple(token["content"] for token in config["added_tokens"]),
        )

    def split(self, text: str) -> list[str]:
        """Return the pre-tokens of `text`, in order."""
        if not any(special in text for special in self.specials):
            return self._split_ordinary(text)
        longest_first = sorted(self.specials, key=len, reverse=True)
        parts = re.split(f"({'|'.join(map(re.escape, longest_first))})", text)
        pre_tokens = self._split_ordinary(parts[0])
        for special, ordinary in zip(parts[1::2], parts[2::2]):
            pre_tokens += [special, *self._split_ordinary(ordinary)]
        return pre_tokens

    def _split_ordinary(self, text: str) -> list[str]:
        if not text.isascii() and _unicode_mismatch_pattern().search(text):
            return _build_library_splitter(self.pattern, self.lower_case)(text)
        if self.lower_case:
            text = unicodedata.normalize("NFC", text).lower()
        return _compile_pattern(self.pattern).findall(text, concurrent=False)


def _normalise_steps(step: dict | None) -> list[dict]:
    """Flatten a step or sequence into a list, dropping the offset-only `trim_offsets` option."""
    if step is None:
        return []
    if step["type"] == "Sequence":
        children = step.get("normalizers", []) + step.get("pretokenizers", [])
        return [substep for child in children for substep in _normalise_steps(child)]
    return [{name: value for name, value in step.items() if name != "trim_offsets"}]


@cache
def _compile_pattern(pattern: str) -> regex.Pattern:
    return regex.compile(pattern)


@cache
def _unicode_mismatch_pattern() -> re.Pattern:
    """Return a regex matching characters that Python and `tokenizers` may handle differently.

    The two use different Unicode versions, which agree on emoji and on characters assigned as of
    Unicode 3.2. Only Python lowercases a capital sigma based on its position in the word. Text
    containing a matched character falls back to the library's splitter, which is ten times slower.
    """
    assigned_chars = (
        c for c in map(chr, range(2**16)) if unicodedata.ucd_3_2_0.category(c) != "Cn"
    )
    safe_chars = "".join(assigned_chars).replace("\N{GREEK CAPITAL LETTER SIGMA}", "")
    return re.compile(f"[^{re.escape(safe_chars)}\U0001f300-\U0001faff]")


@cache
def _build_library_splitter(
    pattern: str, lower_case: bool
) -> Callable[[str], list[str]]:
    steps = [normalizers.NFC(), normalizers.Lowercase()] if lower_case else []
    normalize = normalizers.Sequence(steps).normalize_str
    split = pre_tokenizers.Split(
        Regex(pattern), "removed", invert=True
    ).pre_tokenize_str
    return lambda text: [pre_token for pre_token, _ in split(normalize(text))]
