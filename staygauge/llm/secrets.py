"""Pattern-based and entropy-based secret detection. Requires no shuffle.

Three regexes match well-known credential formats. In addition, a sliding window scans each long run
of key-like characters, and spans with high Shannon entropy for their character class are reported
unless the run matches the allow-list.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.llm.batches import make_text_udf
from staygauge.llm.rows import text_or_empty


class CharacterClass(NamedTuple):
    """An alphabet with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


class Finding(NamedTuple):
    """A span in code points, end exclusive. The secret itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0),
    CharacterClass("entropy_base36", "0-9A-Z", 20, 3.5),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_-", 24, 4.0),
)

# Known high-entropy false positives. Each pattern is searched for in the full character-class run.
ALLOW_LIST = (
    # UUIDs.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Placeholders and sequential characters.
    r"(?i)example|sample|dummy|placeholder|changeme|x{6}|abcdefgh|01234567|12345678|qwertyui",
    # Numbers and uppercase words.
    r"^(?:[0-9_/-]+|[A-Z_/-]+)$",
    # Words, camel-case names, paths and slugs, with digits only standalone or as a word suffix.
    r"^[_/-]*+(?:(?:[A-Z]{0,5}[a-z]{2,}+|[A-Za-z]?[0-9]*+(?=[_/-]|$))[_/-]*+)++$",
    # Integrity digests of public files.
    r"^sha(?:1|256|384|512)-",
)

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_STANDALONE_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
PATTERN_KINDS = ("assign", *_STANDALONE_PATTERNS)
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int>>"


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the entropy in bits of each sliding window of ``text``, computed incrementally."""
    entropy_terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, total = dict.fromkeys(text, 0), 0.0
    for index, incoming in enumerate(text):
        if index >= window_size:
            outgoing = text[index - window_size]
            counts[outgoing] -= 1
            total += (
                entropy_terms[counts[outgoing]] - entropy_terms[counts[outgoing] + 1]
            )
        counts[incoming] += 1
        total += entropy_terms[counts[incoming]] - entropy_terms[counts[incoming] - 1]
        if index >= window_size - 1:
            yield math.log2(window_size) - total / window_size


def _find_high_entropy_spans(text: str, char_class: CharacterClass) -> list[list[int]]:
    spans: list[list[int]] = []
    for start, entropy in enumerate(window_entropies(text, char_class.window)):
        if entropy < char_class.min_bits:
            continue
        if not spans or spans[-1][1] < start:
            spans.append([start, start])
        spans[-1][1] = start + char_class.window
    return spans


class _Scanner:
    def __init__(self, classes: Sequence[CharacterClass], allow_list: Sequence[str]):
        self._runs = {
            char_class: re.compile(f"[{char_class.alphabet}]{{{char_class.window},}}")
            for char_class in classes
        }
        self._allowed = [re.compile(pattern) for pattern in allow_list]
        self._kinds = [*PATTERN_KINDS, *(char_class.kind for char_class in classes)]
        min_window = min((char_class.window for char_class in classes), default=1)
        self._candidates = re.compile(f"[!-~]{{{min_window},}}")

    def _by_form(self, text: str) -> Iterator[Finding]:
        for match in _ASSIGNMENT.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
                yield Finding("assign", *match.span(), match.start(2))
        for kind, pattern in _STANDALONE_PATTERNS.items():
            for match in pattern.finditer(text):
                yield Finding(kind, *match.span(), match.start())

    def _by_entropy(self, text: str) -> Iterator[Finding]:
        for candidate in self._candidates.finditer(text):
            for char_class, run_pattern in self._runs.items():
                for match in run_pattern.finditer(text, *candidate.span()):
                    if any(pattern.search(match[0]) for pattern in self._allowed):
                        continue
                    for start, end in _find_high_entropy_spans(match[0], char_class):
                        start = match.start() + start
                        end = match.start() + end
                        yield Finding(char_class.kind, start, end, start)

    def scan(self, text: str) -> list[Finding]:
        findings = [*self._by_form(text), *self._by_entropy(text)]
        return sorted(
            findings,
            key=lambda finding: (finding.start, self._kinds.index(finding.kind)),
        )

    def redact(self, text: str, mask: str) -> str | None:
        """Return the text with each merged secret span masked, or ``None`` if it has no secrets."""
        parts, cursor = [], 0
        for start, end in sorted(
            (finding.value_start, finding.end) for finding in self.scan(text)
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with every ``Finding`` in the full text, ordered by start offset.

    The kinds are ``assign`` (a password, secret, token or API key assignment; the span includes
    the name), ``access`` (an access key id), ``hex`` (24 or more lowercase hex digits) and those
    of ``classes``, whose alphabets must be ASCII. Ties on start offset are broken in that order.
    The allow-list suppresses only entropy findings. Null or empty text has no findings, and
    duplicate rows get identical results.
    """
    scan_udf = make_text_udf(_Scanner(classes, allow_list).scan, _FINDINGS_SCHEMA)
    return docs.withColumn("secrets", scan_udf(text_or_empty()))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the values that ``find_secrets`` reports with ``mask``, merging overlapping spans.

    Null text and text without secrets are left unchanged.
    """
    scanner = _Scanner(classes, allow_list)
    redact_udf = make_text_udf(lambda text: scanner.redact(text, mask), "string")
    return docs.withColumn("text", F.coalesce(redact_udf(text_or_empty()), "text"))
