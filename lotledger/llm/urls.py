"""Allow or block URLs using glob rules, matched in a single pass by a bit-parallel automaton.

Each pattern character maps to one bit of a state vector made up of 64-bit words. For each input
character, the state is shifted by one and masked with the positions that accept that character
(Shift-And); a ``*`` lets a bit stay set. Each character costs a few word operations, vectorized
over a batch of URLs.

URLs are canonicalized before matching, so alternative spellings of a URL cannot bypass a rule.
"""

from __future__ import annotations

import posixpath
import re
import unicodedata
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame

from lotledger.llm.frames import text_or_empty
from lotledger.llm.tasks import with_computed_columns

VERDICTS = ("block", "allow")

# Size limit for the broadcast masks: enough for about a million rules of typical length.
MAX_MASK_BYTES = 1 << 29

_HOST_AND_PATH_PATTERN = re.compile(r"://([^/?#]*)([^?#]*)")
_PORT_PATTERN = re.compile(r":[0-9]*\Z")
_LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)

# Browsers treat a backslash as a slash, and ignore tabs and line breaks.
_BROWSER_NORMALIZATION = str.maketrans("\\", "/", "\t\r\n")

_MAX_LABEL_CHARS = 63
_STATE_WORDS = 1 << 18


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``.

    In both host and path, ``*`` matches any number of characters and ``?`` matches one; host wildcards
    never match a slash. The path must start with a slash, or be empty to also match the bare host.
    Specify both in the form returned by `canonical_parts`; only A-Z in the host are lowercased automatically.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in VERDICTS
            or not self.host
            or "/" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"Not a valid rule: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        """Return the rule's glob patterns, to be matched against the concatenated host and path."""
        host = self.host.translate(_LOWER_ASCII)
        paths = [self.path + "*"] if self.path else ["", "/*"]
        return [subdomain + host + path for subdomain in ("", "*.") for path in paths]


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = "allow",
    canonical: bool = True,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the name of the longest matching rule) and ``verdict`` columns.

    Host and path come from `canonical_parts`, or from `written_parts` if ``canonical`` is false. Both
    are empty if the URL is null or has no ``://``. Ties in rule length go to blocking rules, then to
    the first rule by name. If no rule matches, the verdict is ``default``.

    Rows are processed independently and URLs are never truncated. Duplicate rows are preserved, and
    empty input gives empty output. Existing columns are kept unless overwritten by one of the four
    output columns. No shuffle is required.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    ranked_rules = sorted(
        set(rules),
        key=lambda rule: (-len(rule.name), VERDICTS.index(rule.verdict), rule.name),
    )
    outcomes = [
        (rule.name, rule.verdict) for rule in ranked_rules for _ in rule.globs()
    ] + [(None, default)]
    automaton = GlobAutomaton([glob for rule in ranked_rules for glob in rule.globs()])
    broadcast_rules = pages.sparkSession.sparkContext.broadcast((automaton, outcomes))
    split_url = canonical_parts if canonical else written_parts

    def classify_urls(urls):
        automaton, outcomes = broadcast_rules.value
        parsed_urls = [split_url(url) for url in urls]
        glob_indices = automaton.first_matches(
            [host + path for host, path in parsed_urls]
        )
        return [
            parts + outcomes[glob_index]
            for parts, glob_index in zip(parsed_urls, glob_indices)
        ]

    return with_computed_columns(
        pages,
        text_or_empty(url_column),
        classify_urls,
        "host string, path string, rule string, verdict string",
    )


def written_parts(url: str) -> tuple[str, str]:
    """Return the raw host (from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased) and path."""
    match = _HOST_AND_PATH_PATTERN.search(url)
    return (match[1].translate(_LOWER_ASCII), match[2]) if match else ("", "")


def canonical_parts(url: str) -> tuple[str, str]:
    """Return the canonical host and path of a URL, or two empty strings if it has no host.

    The host is stripped of user info, port and redundant dots, and converted to lowercase Unicode. The
    path is percent-decoded once, has repeated slashes and dot segments resolved, and defaults to ``/``.
    """
    authority, path = written_parts(url.strip().translate(_BROWSER_NORMALIZATION))
    hostname = unicodedata.normalize(
        "NFKC", unquote(_PORT_PATTERN.sub("", authority.rpartition("@")[2]))
    ).lower()
    # Re-escape decoded slashes so they don't terminate the host.
    host = ".".join(
        _decode_punycode_label(label) for label in hostname.split(".") if label
    ).replace("/", "%2f")
    if not host:
        return "", ""
    path = "/" + unquote(path).lstrip("/")
    trailing_slash = "/" if path.endswith(("/", "/.", "/..")) else ""
    return host, posixpath.normpath(path).rstrip("/") + trailing_slash


def _decode_punycode_label(label: str) -> str:
    """Decode a hostname label if it is valid Punycode; otherwise return it unchanged."""
    if label.startswith("xn--") and len(label) <= _MAX_LABEL_CHARS:
        with suppress(UnicodeError):
            return label.encode().decode("idna")
    return label


class GlobAutomaton:
    """Shift-And automaton for full-string glob matching. Wildcards before a glob's first slash don't match slashes."""

    def __init__(self, globs: Sequence[str]):
        # Mask row 0 is shared by all characters that don't appear in any glob.
        symbol_to_row = {
            symbol: row
            for row, symbol in enumerate(sorted({"/"}.union(*globs) - {"*", "?"}), 1)
        }
        num_words = sum(len(glob) + 1 for glob in globs) // 64 + 1
        if 16 * num_words * (len(symbol_to_row) + 1) > MAX_MASK_BYTES:
            raise ValueError(
                "The rules are too many for one automaton; apply them in several passes."
            )
        self.rows = np.zeros(ord(max(symbol_to_row)) + 2, np.int32)
        self.rows[[ord(symbol) for symbol in symbol_to_row]] = list(
            symbol_to_row.values()
        )
        self.enter, self.stay = np.zeros(
            (2, len(symbol_to_row) + 1, num_words), np.uint64
        )
        self.start, self.accept = np.zeros((2, num_words), np.uint64)
        all_rows = np.arange(len(symbol_to_row) + 1)
        non_slash_rows = np.delete(
            np.arange(len(symbol_to_row) + 1), symbol_to_row["/"]
        )

        position, end_positions = -1, []
        for glob in globs:
            # No transition leads into a glob's first bit, so state can't leak from the previous glob.
            position = position + 1
            wildcard_rows = non_slash_rows
            self.start[position // 64] |= _bit_mask(position)
            for symbol in glob:
                if symbol == "*":
                    self.stay[wildcard_rows, position // 64] |= _bit_mask(position)
                    continue
                position += 1
                self.enter[
                    wildcard_rows if symbol == "?" else symbol_to_row[symbol],
                    position // 64,
                ] |= _bit_mask(position)
                wildcard_rows = all_rows if symbol == "/" else wildcard_rows
            self.accept[position // 64] |= _bit_mask(position)
            end_positions.append(position)
        self.ends = np.array(end_positions, np.int64)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        batch_size = max(1, _STATE_WORDS // len(self.start))
        return np.concatenate(
            [
                self._match(texts[offset : offset + batch_size])
                for offset in range(0, len(texts), batch_size)
            ]
        )

    def _match(self, texts: Sequence[str]) -> np.ndarray:
        symbols = self.rows.take(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), mode="clip"
        )
        end_offsets = np.cumsum([len(text) for text in texts])
        active = np.arange(len(texts))
        cursor = np.r_[0, end_offsets[:-1]]
        state = np.tile(self.start, (len(texts), 1))
        final_state = np.zeros_like(state)
        while len(active):
            done = (cursor == end_offsets[active]) | ~state.any(axis=1)
            if done.any():
                final_state[active[done]] = state[done] & self.accept
                active = active[~done]
                cursor = cursor[~done]
                state = state[~done]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = (
                shifted & self.enter[symbols[cursor]]
                | state & self.stay[symbols[cursor]]
            )
            cursor += 1

        word_index = (final_state != 0).argmax(axis=1)
        bits = final_state[np.arange(len(texts)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & bits - np.uint64(1))
        return np.where(
            bits != 0, np.searchsorted(self.ends, lowest_set_bit), len(self.ends)
        )


def _bit_mask(position: int) -> np.uint64:
    return np.uint64(1 << position % 64)
