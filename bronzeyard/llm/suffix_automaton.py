"""A suffix automaton (Blumer et al., 1985) over the words of one reference shard."""

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Index of all word n-grams in the passages, tracking the first document containing each.

    ``passages`` are (document id, words) pairs in ascending id order.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]] = ()):
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_documents = [0]
        for doc_id, words in passages:
            self.add(doc_id, words)

    @property
    def states(self) -> int:
        return len(self._moves)

    def add(self, doc_id: int, words: Sequence[bytes]) -> None:
        """Index a passage. ``doc_id`` must not be less than any previously added id."""
        state = 0
        for word in words:
            state = self._extend(state, word, doc_id)

    def add_windows(
        self, doc_id: int, words: Sequence[bytes], window: int, piece_words: int
    ) -> None:
        """Index enough of a passage to match all of its n-grams of ``window`` words.

        A long passage is split into overlapping chunks, and chunks with no new n-gram are skipped.
        This keeps memory usage low for repetitive text of any length.
        """
        for start in range(0, len(words) - window + 1, piece_words):
            chunk = words[start : start + piece_words + window - 1]
            match_lengths = (
                self.matching_statistics(chunk, doc_id + 1)[window - 1 :]
                if start
                else [0]
            )
            if min(match_lengths) < window:
                self.add(doc_id, chunk)

    def matching_statistics(self, words: Sequence[bytes], doc_id: int) -> list[int]:
        """Return the longest match length ending at each word, against earlier documents only."""
        transitions = self._moves
        first_doc_ids = self._first_documents
        state, length, match_lengths = 0, 0, []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc_ids[target] < doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = self._links[state]
                length = self._lengths[state]
            match_lengths.append(length)
        return match_lengths

    def _extend(self, state: int, word: bytes, doc_id: int) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, 0, self._lengths[state] + 1, doc_id)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the target state for ``word``, cloning it if it also represents longer n-grams."""
        target = self._moves[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(
            self._moves[target].copy(),
            self._links[target],
            length,
            self._first_documents[target],
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], link: int, length: int, doc_id: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        self._first_documents.append(doc_id)
        return len(self._moves) - 1
