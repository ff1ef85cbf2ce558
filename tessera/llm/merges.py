"""Which tokens merging can leave side by side, for vocabularies that are built by merging.

A token is made by a last merge of two smaller ones, these by earlier merges, and so on. Two
tokens stay side by side unless a merge across their border comes before the merges that
make them. Taking these back one at a time, latest first, shows everything that ever met at
the border, in about as many steps as the tokens are deep.
"""

from __future__ import annotations

from collections import Counter

_NONE = float("-inf")


class Merges:
    """``scores`` has every token's merge score; the highest merges first, the leftmost of equal ones."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # Scores that several merged tokens share do not order them; these few (runs of spaces
        # in some vocabularies) are always merged step by step.
        shared = Counter(score for token, score in scores.items() if len(token) > 1)
        self.unordered = {token for token, score in scores.items() if shared[score] > 1}
        # The tokens that merging can make, with the two that their last merge joins.
        self.halves: dict[str, tuple[str, str] | None] = {}
        for token in sorted(scores, key=len):
            self._find_halves(token)

    def _find_halves(self, token: str) -> None:
        if len(token) == 1 or (token in self.unordered and self.merged(token) == [token]):
            self.halves[token] = None
        elif token not in self.unordered:
            for i in range(1, len(token)):
                a, b = token[:i], token[i:]
                if a in self.halves and b in self.halves and not self._merge_across(a, b):
                    self.halves[token] = a, b
                    break

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text step by step."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = max((scores.get(a + b, _NONE), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == _NONE:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _merge_across(self, a: str, b: str) -> bool:
        """Whether a merge across their border comes before the merges that make ``a`` and ``b``.

        What meets at the border after a merge is taken back must not have a better score than
        that merge (or the same, if it stands further left).
        """
        scores, halves = self.scores, self.halves
        while True:
            split_a, split_b = halves.get(a), halves.get(b)
            if split_a and (not split_b or scores[a] < scores[b]):
                limit, a = scores[a], split_a[1]
                if scores.get(a + b, _NONE) > limit:
                    return True
            elif split_b:
                limit, b = scores[b], split_b[0]
                if scores.get(a + b, _NONE) >= limit:
                    return True
            else:
                return False

    def go_together(self, a: str, b: str) -> bool:
        """Whether merging the characters of both gives the two tokens again."""
        if a in self.unordered or b in self.unordered:
            return self.merged(a + b) == [a, b]
        return a + b not in self.scores and not self._merge_across(a, b)
