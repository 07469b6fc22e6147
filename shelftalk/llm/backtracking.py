"""Exact left-to-right byte-pair encoding (BPE) that uses backtracking instead of merging over the whole text.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: re-encoding their
concatenation yields the same two tokens. The encoder therefore tries the longest token at each position, then shorter
ones, and backtracks when none is compatible. Only one valid sequence can end at a given position, so dead ends are
recorded in a bitfield and never retried. This makes the running time linear in the length of the text.
"""

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 2**17


class BacktrackingEncoder:
    """BPE tokenizer for a scored vocabulary. Higher ``scores`` merge first, and ties go to the leftmost pair."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        # A token that does not encode to itself can never appear in an encoding.
        reachable = {token for token in scores if self.merge(token) == [token]}
        self._next_shorter = {
            token: _longest_prefix(token, reachable)
            for token in reachable
            if len(token) > 1
        }
        self._matcher = ahocorasick.Automaton()
        for token in reachable:
            self._matcher.add_word(token, (len(token) - 1, token))
        self._matcher.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self.merge(left + right) == [left, right]
        )

    def merge(self, text: str) -> list[str]:
        """Tokenize a short text with naive BPE: merge the highest-scoring adjacent pair until no merge applies."""
        tokens = list(text)
        while len(tokens) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(tokens)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        return tokens

    def split(self, text: str) -> list[str]:
        """Return the same tokens as ``merge`` in linear time. An out-of-vocabulary character becomes its own token."""
        if not text:
            return []
        longest_match = list(text)
        for last_index, (offset, token) in self._matcher.iter(text):
            longest_match[last_index - offset] = token

        compatible = self._compatible
        next_shorter = self._next_shorter
        length = len(text)
        failed = bytearray(length // 8 + 1)
        tokens, pos, token = [], 0, longest_match[0]
        while True:
            end = pos + len(token)
            if not failed[end >> 3] >> (end & 7) & 1 and (
                not tokens or compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == length:
                    return tokens
                pos, token = end, longest_match[end]
            elif token in next_shorter:
                token = next_shorter[token]
            else:
                failed[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= len(token)


def _longest_prefix(token: str, vocabulary: set[str]) -> str:
    return next(
        (
            token[:end]
            for end in range(len(token) - 1, 1, -1)
            if token[:end] in vocabulary
        ),
        token[0],
    )
