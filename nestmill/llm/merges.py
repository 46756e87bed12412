"""Batched byte-pair encoding (BPE) that reuses work across words with common prefixes.

Dropping the last token of a word's encoding gives the encoding of the remaining prefix. Each prefix
therefore needs only one state, its last token: the unique token that ends the prefix and is compatible
with the preceding token, meaning no merge crosses their boundary. Words are inserted into a trie, and
the states are propagated depth-first. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

import functools
import itertools
import math
from array import array
from collections.abc import Sequence

_MAX_CACHED_STEPS = 1 << 17
_WORDS_PER_TRIE = 4096


class MergeTable:
    """The ``model`` section of a tokenizer file, with tokens indexed in creation order: base symbols, then merges."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"] or ""
        merged_tokens = [left + right for left, right in model["merges"]]
        symbols = [
            token for token in model["vocab"] if len(token.removesuffix(suffix)) == 1
        ]
        self._suffix = suffix
        self._tokens = symbols + merged_tokens
        token_to_index = {token: index for index, token in enumerate(self._tokens)}
        self._halves = [None] * len(symbols) + [
            (token_to_index[left], token_to_index[right])
            for left, right in model["merges"]
        ]
        self._merged = {pair: index for index, pair in enumerate(self._halves) if pair}
        self._ids = [model["vocab"][token] for token in self._tokens]
        if len(token_to_index) < len(self._tokens) or any(
            max(pair) > index for pair, index in self._merged.items()
        ):
            raise ValueError("each token must come from one merge of earlier tokens")
        self._may_follow = functools.lru_cache(_MAX_CACHED_STEPS)(self._stay_apart)
        self._step = functools.lru_cache(_MAX_CACHED_STEPS)(self._endings)

    def encode(self, words: Sequence[str]) -> list[bytes]:
        """Return each word's token ids as packed 32-bit integers. One trie is built per batch of sorted words."""
        encoded, sorted_words = {}, iter(sorted(words))
        while batch := list(itertools.islice(sorted_words, _WORDS_PER_TRIE)):
            encoded |= self._walk(batch)
        return [encoded[word] for word in words]

    def _walk(self, words: list[str]) -> dict[str, bytes]:
        ids = self._ids
        step = self._step
        may_follow = self._may_follow
        # (last token, its length in symbols) for each prefix on the current path, indexed by prefix length.
        states = [(0, 0)] * (1 + max(map(len, words)))
        encoded = {}
        stack = [(0, "", edge) for edge in _build_radix_trie(words).values()]
        while stack:
            depth, tail, (symbols, child) = stack.pop()
            is_leaf = type(child) is str
            for symbol in symbols:
                depth += 1
                tail, candidates = step(tail + symbol, is_leaf)
                for candidate in candidates:
                    token, length = candidate
                    if length == depth or may_follow(states[depth - length][0], token):
                        states[depth] = candidate
                        break
                else:
                    raise ValueError(f"the vocabulary lacks the symbol {symbol!r}")
            if is_leaf:
                reversed_ids = []
                while depth:
                    token, length = states[depth]
                    reversed_ids.append(ids[token])
                    depth -= length
                encoded[child] = array("i", reversed_ids[::-1]).tobytes()
            else:
                for edge in child.values():
                    stack.append((depth, tail, edge))
        return encoded

    @functools.cached_property
    def _possible(self) -> dict[str, int]:
        """The tokens that can appear in an encoding. The rest are unreachable because an earlier merge preempts them."""
        reachable: list[bool] = []
        for index, pair in enumerate(self._halves):
            reachable.append(
                not pair
                or reachable[pair[0]]
                and reachable[pair[1]]
                and self._stay_apart(*pair, index)
            )
        return {
            token: index for index, token in enumerate(self._tokens) if reachable[index]
        }

    @functools.cached_property
    def _beginnings(self) -> set[str]:
        return {
            token[:length] for token in self._possible for length in range(len(token))
        }

    def _endings(self, tail: str, ends_word: bool) -> tuple[str, list[tuple[int, int]]]:
        """Return the longest suffix of ``tail`` that is a proper prefix of a token, and the tokens that end ``tail``."""
        suffixes = [tail[start:] for start in range(len(tail))]
        end_marker = self._suffix if ends_word else ""
        tokens = [
            (self._possible[suffix + end_marker], len(suffix))
            for suffix in suffixes
            if suffix + end_marker in self._possible
        ]
        return next(filter(self._beginnings.__contains__, suffixes), ""), tokens

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked before ``rank_limit`` crosses the boundary between two tokens.

        The merges that built the tokens are undone in reverse order. Each pair that is adjacent at the
        boundary must rank after the merge that consumed one of its two tokens.
        """
        merge_ranks = self._merged
        merge_pairs = self._halves
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left > right and merge_pairs[left]:
                rank_limit, left = left, merge_pairs[left][1]
            elif merge_pairs[right]:
                # When two occurrences of the same merge overlap, the leftmost is applied.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False


def _build_radix_trie(words: list[str]) -> dict:
    """Build a path-compressed trie, so that even a very long word uses little more memory than its text.

    A node maps the first symbol of each edge to (edge label, child). At a leaf, the child is the word itself.
    """
    trie: dict = {}
    for word in words:
        node, prefix, depth = trie, word[:-1], 0
        while depth < len(prefix):
            first_symbol = prefix[depth]
            label, child = node.get(first_symbol) or node.setdefault(
                first_symbol, (prefix[depth:], {})
            )
            if not prefix.startswith(label, depth):
                common_len = 1
                while prefix.startswith(label[common_len], depth + common_len):
                    common_len += 1
                node[first_symbol] = label, child = label[:common_len], {
                    label[common_len]: (label[common_len:], child)
                }
            node, depth = child, depth + len(label)
        # A word's last symbol uses separate end-of-word tokens, so it is a leaf even if the word is a prefix of another.
        node[word[-1], "end"] = word[-1], word
    return trie
