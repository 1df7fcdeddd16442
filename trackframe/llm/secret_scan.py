"""Detect and redact credentials.

Three regexes match well-known formats. Any other string in a sensitive context is reported if it is
*novel*: zstandard still needs most of a byte per character to encode it, given a dictionary of common
identifiers and the surrounding text. Identifiers and placeholders compress well; random keys don't.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.llm.texts import batch_udf, document_id, text_or_empty

# Secret kind -> (regex whose last group captures the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KINDS = (*PATTERNS, "novel")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}=*")
PLAIN_WORDS = re.compile(r"[-_/]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[-_/]++|$))++")
# Keywords that typically precede a credential, and service-specific credential prefixes.
SENSITIVE_WORD = re.compile(
    r"(?ai)auth(?!or(?!i[sz]))|bearer|credential|key|passphrase|passw|pwd|secret|token"
)
SENSITIVE_PREFIX = re.compile(
    r"AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|hf_|sk[-_]|xox[abprs]-"
)
SENSITIVE_WINDOW_CHARS = 48
# Separators within a multipart credential: dots in a signed token or line breaks in a key block.
PART_SEPARATORS = (".", "\n", "\r\n")

CONTEXT_CHARS = 512
MIN_BYTES_PER_CHAR = 0.6
COMPRESSION_LEVEL = 19
MAX_DICTIONARY_BYTES = 1 << 20
# The first match in a zstd frame adds header overhead. This prefix absorbs it so it can't inflate a candidate's score.
FIRST_MATCH = b" " * 32

# Words commonly used in identifiers and placeholders in code and configuration.
COMMON_IDENTIFIERS = tuple("""
    access account address admin application authentication authorization bearer bucket buffer builder cache
    callback certificate change client configuration connection content context controller create credentials
    current data database default delete development directory dummy encoded encryption endpoint environment example
    exception expiration factory field file filename format from function generate handler hash header here
    identifier identity index info insert instance interface internal invalid length list load location make manager
    message method name number object options parameter password path placeholder primary private process production
    project property provider public read redacted refresh replace repository request required resource response
    result sample secret security server service session settings signature storage store string system template
    test testing timeout token type update user username validate value variable version with write your 0123456789
    1234567890 abcdefghijklmnopqrstuvwxyz
    """.split())

REDACTION = "[SECRET]"
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class Span(NamedTuple):
    """The kind and code point offsets of a secret; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Scans one text at a time for secrets."""

    def __init__(self, dictionary: bytes) -> None:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_content_size=False
        )

    def spans(self, text: str, whole_matches: bool = False) -> list[Span]:
        """Return all secret spans, sorted by start offset and then in ``KINDS`` order.

        See :func:`find_secrets` for ``whole_matches``.
        """
        pattern_spans = []
        unmatched_mask = bytearray(b"\1") * len(text)
        for kind, (pattern, min_length) in PATTERNS.items():
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                if end - start >= min_length:
                    pattern_spans.append(
                        Span(kind, match.start() if whole_matches else start, end)
                    )
                    unmatched_mask[start:end] = bytes(end - start)
        novel_spans = [
            span
            for span in self._novel_spans(text)
            if 1 in unmatched_mask[span.start : span.end]
        ]
        return sorted(pattern_spans + novel_spans, key=lambda span: span.start)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that ``text[start:end]`` adds to its context."""
        candidate = text[start:end]
        context = f"{text[end : end + CONTEXT_CHARS]}\n{text[max(start - CONTEXT_CHARS, 0) : start]}"
        # Nearby repeats should lower the score of an identifier, but not of a key that was pasted twice.
        if any(map(str.isdigit, candidate)):
            context = context.replace(candidate, "")
        return (
            self._compressed_size(context + candidate) - self._compressed_size(context)
        ) / len(candidate)

    def _compressed_size(self, text: str) -> int:
        return len(self._compressor.compress(FIRST_MATCH + text.encode()))

    def _novel_spans(self, text: str) -> Iterator[Span]:
        next_part_starts: list[int] = []
        for match in CANDIDATE.finditer(text):
            start, end = match.span()
            if PLAIN_WORDS.fullmatch(match[0]):
                continue
            keyword_match = SENSITIVE_WORD.search(
                text, max(start - SENSITIVE_WINDOW_CHARS, 0), start
            )
            is_sensitive = (
                keyword_match
                or SENSITIVE_PREFIX.match(match[0])
                or start in next_part_starts
            )
            if is_sensitive and self.novelty(text, start, end) >= MIN_BYTES_PER_CHAR:
                next_part_starts = [
                    end + len(sep)
                    for sep in PART_SEPARATORS
                    if text.startswith(sep, end)
                ]
                yield Span("novel", start, end)


def identifier_dictionary(identifiers: Sequence[str] = COMMON_IDENTIFIERS) -> bytes:
    """Build a compression dictionary from the identifiers in snake_case, CamelCase and CONSTANT_CASE."""
    case_variants = [
        "_".join(identifiers),
        "".join(map(str.title, identifiers)),
        "_".join(identifiers).upper(),
    ]
    dictionary = " ".join(case_variants).encode()
    if len(dictionary) > MAX_DICTIONARY_BYTES:
        raise ValueError(
            f"The identifiers make a dictionary of more than {MAX_DICTIONARY_BYTES} bytes"
        )
    return dictionary


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = COMMON_IDENTIFIERS,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` array of :class:`Span` structs for each row.

    An assignment's span covers only its value, the part that is redacted. With ``whole_matches`` it starts
    at the keyword instead, such as ``password``; the same secrets are detected either way.

    Add a codebase's own vocabulary to ``identifiers`` to reduce false positives. Spans of different
    kinds may overlap. Null and empty texts have no spans. Duplicate rows and rows with null IDs are
    preserved; other columns are dropped.
    """
    dictionary = identifier_dictionary(identifiers)

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(dictionary)
        return pa.array(
            [scanner.spans(text, whole_matches) for text in texts.to_pylist()],
            pa.list_(SPAN_TYPE),
        )

    scan_udf = batch_udf(scan_batch, "array<struct<kind string, start long, end long>>")
    return docs.select(document_id(), scan_udf(text_or_empty()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = COMMON_IDENTIFIERS,
    replacement: str = REDACTION,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``replacement``, keeping all rows and columns.

    Null texts stay null. If an ``n_chars`` column exists, it is recomputed for redacted texts.
    """
    dictionary = identifier_dictionary(identifiers)

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(dictionary)
        return pa.array(
            [
                _redact_text(text, scanner.spans(text), replacement)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    redacted = batch_udf(redact_batch, "string")(text_or_empty())
    doc = F.col("doc").withField("text", F.coalesce("redacted", "doc.text"))
    if "n_chars" in docs.columns:
        redacted_length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField("n_chars", F.coalesce(redacted_length, "doc.n_chars"))
    return (
        docs.select(F.struct("*").alias("doc"), redacted.alias("redacted"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _redact_text(text: str, spans: Sequence[Span], replacement: str) -> str | None:
    """Return the redacted text, or ``None`` if there are no spans, to avoid sending clean text back to the JVM."""
    if not spans:
        return None
    segments = [text[: spans[0].start]]
    cursor = spans[0].end
    for _, start, end in spans:
        if start > cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])
