"""Multi-pattern glob matching using bit-parallel Shift-And with wildcards (Navarro and Raffinot, 2002).

Each pattern character maps to a bit in a state vector of 64-bit words, set while the pattern matches up to
that position. Each input character shifts and masks the vector, and states preceding a star have a
self-loop. Matching therefore never backtracks, regardless of the patterns.

Most patterns require a complete keyword, such as a hostname label. Patterns are bucketed by their rarest
keyword, and each text only advances the state words for its own keywords and for patterns without keywords.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidetally.llm.arrays import Ragged, slices_by_size

_TOKEN = re.compile(r"\\.|\*+|\[[^]]+]|.", re.DOTALL)
_KEYWORD_CHARS = "A-Za-z0-9"
_ONE, _TOP_BIT = np.uint64(1), np.uint64(63)


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


class WildcardAutomaton:
    """Vectorized matcher that finds the first matching glob for each text in a batch.

    ``**`` matches any sequence of characters, ``*`` any sequence without a slash, ``?`` one non-slash
    character, and ``[abc]`` one of the listed characters. A backslash escapes the next character.
    """

    def __init__(self, globs: Sequence[str]):
        patterns = [_TOKEN.findall(glob) for glob in globs]
        keywords = list(map(_extract_keywords, patterns))
        counts = Counter(word for required in keywords for word in required)
        buckets = defaultdict(list, {"": []})
        for glob_idx, required in enumerate(keywords):
            buckets[
                min(required, key=lambda word: (counts[word], -len(word)), default="")
            ].append(glob_idx)

        # Start states have no incoming transitions, so bits cannot carry over from the previous pattern.
        by_char = defaultdict(list)
        by_wildcard = defaultdict(list)
        starts = []
        ends = []
        bounds = [0]
        bit = 0
        for bucket in buckets.values():
            for glob_idx in bucket:
                starts.append(bit)
                for token in patterns[glob_idx]:
                    bit += token[0] != "*"
                    if token[0] in "*?":
                        by_wildcard[token[:2]].append(bit)
                    else:
                        for char in _expand_token(token):
                            by_char[char].append(bit)
                ends.append(bit)
                bit += 1
            bounds.append(bit)

        self.words = bit // 64 + 1
        self.keywords = pa.array(buckets, pa.string())
        self.first_word = np.array(bounds[:-1]) // 64
        self.end_word = -(-np.array(bounds[1:]) // 64)
        self.start_bits = np.array(starts)
        self.glob_numbers = np.array([i for bucket in buckets.values() for i in bucket])
        self.starts, self.ends = self._mask(starts), self._mask(ends)
        # One symbol per character used in the patterns, plus a final catch-all symbol.
        chars = sorted({*by_char, "/"})
        self.alphabet = np.array(list(map(ord, chars)), np.uint32)
        self.slash = chars.index("/")
        self.enters = np.stack(
            [self._mask(by_char[char]) for char in (*chars, None)]
        ) | self._mask(by_wildcard["?"])
        self.enters[self.slash] = self._mask(by_char["/"])
        self.stays_at_slash = self._mask(by_wildcard["**"])
        self.stays = self._mask(by_wildcard["*"]) | self.stays_at_slash

    def _mask(self, bits: Iterable[int]) -> np.ndarray:
        mask = np.zeros(64 * self.words, bool)
        mask[np.fromiter(bits, np.int64)] = True
        return np.packbits(mask, bitorder="little").view("<u8")

    def first_matches(
        self, texts: pa.Array, states_per_batch: int = 1 << 16
    ) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        code_points = np.frombuffer(
            Ragged.of_bytes(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        nearest = np.minimum(
            np.searchsorted(self.alphabet, code_points), len(self.alphabet) - 1
        )
        symbols = np.where(
            self.alphabet[nearest] == code_points, nearest, len(self.alphabet)
        )
        symbols = Ragged.of_lengths(symbols, pc.utf8_length(texts).to_numpy())

        matches, (text_idx, first_word, n_words) = np.full(
            len(texts), len(self.glob_numbers)
        ), self.live_words(texts)
        for batch in slices_by_size(n_words, states_per_batch):
            counts = n_words[batch]
            word_idx = np.arange(counts.sum()) + np.repeat(
                first_word[batch] - np.cumsum(counts) + counts, counts
            )
            row_idx = np.repeat(text_idx[batch], counts)
            state_idx, bit = self._accepted(
                symbols,
                row_idx,
                word_idx,
                word_idx != np.repeat(first_word[batch], counts),
            )
            pattern_idx = (
                np.searchsorted(
                    self.start_bits, 64 * word_idx[state_idx] + bit, side="right"
                )
                - 1
            )
            np.minimum.at(
                matches,
                row_idx[state_idx],
                self.glob_numbers[pattern_idx].astype(np.int64),
            )
        return np.where(matches < len(self.glob_numbers), matches, -1)

    def live_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, first state word, word count) for each text's candidate buckets, longest texts first."""
        terms = pc.split_pattern_regex(texts, f"[^{_KEYWORD_CHARS}]+")
        bucket = pc.index_in(terms.flatten(), self.keywords).fill_null(0).to_numpy()
        with_keyword = (
            terms.value_parent_indices().to_numpy() * len(self.keywords) + bucket
        )
        without_keyword = np.arange(len(texts)) * len(self.keywords)
        text_idx, bucket = np.divmod(
            np.union1d(with_keyword, without_keyword), len(self.keywords)
        )
        order = np.argsort(-pc.utf8_length(texts).to_numpy()[text_idx], kind="stable")
        return (
            text_idx[order],
            self.first_word[bucket[order]],
            (self.end_word - self.first_word)[bucket[order]],
        )

    def _accepted(
        self,
        symbols: Ragged,
        row_idx: np.ndarray,
        word_idx: np.ndarray,
        carry_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each state word over its row of ``symbols`` and return the state index and bit of each match."""
        states = self.starts[word_idx]
        loops = self.stays[word_idx]
        slash_loops = self.stays_at_slash[word_idx]
        offsets = symbols.offsets[row_idx]
        lengths = symbols.lengths[row_idx]
        # Texts are sorted longest first, so the states of unfinished texts always form a prefix of the array.
        for position, n in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            active = states[:n]
            symbol = symbols.values[offsets[:n] + position]
            shifted = active << _ONE
            shifted[1:] |= (active[:-1] >> _TOP_BIT) & carry_mask[1:n]
            loop_mask = np.where(symbol == self.slash, slash_loops[:n], loops[:n])
            active[:] = shifted & self.enters[symbol, word_idx[:n]] | active & loop_mask
        states &= self.ends[word_idx]
        matched = np.flatnonzero(states)
        match_idx, bit = np.nonzero(
            np.unpackbits(states[matched].view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
        )
        return matched[match_idx], bit


def _expand_token(token: str) -> str:
    """Return the characters matched by a non-wildcard token."""
    return token[1:-1] if len(token) > 2 else token[-1]


def _extract_keywords(tokens: list[str]) -> list[str]:
    """Return the alphanumeric keywords that must appear as whole words in every match of a pattern."""

    def normalize_token(token: str) -> str:
        chars = _expand_token(token)
        if token[0] in "*?" or any(char.isascii() and char.isalnum() for char in chars):
            return chars if len(chars) == 1 and token[0] not in "*?" else "*"
        return " "

    return [
        word
        for word in "".join(map(normalize_token, tokens)).split()
        if "*" not in word
    ]
