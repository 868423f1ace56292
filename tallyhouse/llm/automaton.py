"""An n-gram model represented as a weighted automaton with failure arcs.

See Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language
models", 2003. Each state is a context observed with a following token. Each observed n-gram is an
arc from its context to its longest suffix that is also a context. Any other token takes the state's
failure arc, which drops the oldest token of the context and applies the backoff weight.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

_ROOT = 0
_LANE_TOKENS = 128


class Ngrams(NamedTuple):
    """N-grams of one order, with their corpus-wide ``count`` and number of distinct ``followers``.

    ``prefix`` and ``suffix`` index the (n-1)-grams without the last and first token, respectively.
    """

    prefix: np.ndarray
    suffix: np.ndarray
    token: np.ndarray
    count: np.ndarray
    followers: np.ndarray


class BackoffAutomaton:
    """Interpolated absolute discounting (Ney, Essen and Kneser, 1994) over given unigrams.

    ``P(w | h) = (max(c(h w) - discount, 0) + discount * followers(h) * P(w | h')) / c(h)``, where
    ``h'`` is ``h`` without its oldest token. The root has an arc for every token, even unseen ones.
    """

    def __init__(
        self, orders: Iterable[Ngrams], unigram_probs: np.ndarray, discount: float
    ) -> None:
        self._tokens = len(unigram_probs)
        self._memory = -1
        labels, weights, targets = [], [], []
        failure = [np.array([_ROOT])]
        backoff = [np.zeros(1)]
        state_count, lower_counts = 1, None
        probs = unigram_probs
        state = np.array([_ROOT])
        target = np.array([_ROOT])
        for ngrams in orders:
            if lower_counts is None:
                is_arc = np.ones(len(unigram_probs), bool)
            else:
                is_arc = (ngrams.count > 0) & (state[ngrams.prefix] != _ROOT)
                discounted = (ngrams.count - discount) / np.maximum(lower_counts, 1)[
                    ngrams.prefix
                ]
                backoff_weights = np.concatenate(backoff)[state[ngrams.prefix]]
                lower_probs = probs[ngrams.suffix]
                probs = np.where(
                    is_arc, discounted + backoff_weights * lower_probs, lower_probs
                )
            labels.append((state[ngrams.prefix] * self._tokens + ngrams.token)[is_arc])
            weights.append(np.log10(probs[is_arc]))

            contexts = np.flatnonzero((ngrams.followers > 0) & (ngrams.count > 0))
            state = np.full(len(ngrams.count), _ROOT)
            state[contexts] = state_count + np.arange(len(contexts))
            suffix_target = target[ngrams.suffix]
            target = np.where(state == _ROOT, suffix_target, state)
            targets.append(target[is_arc])
            failure.append(suffix_target[contexts])
            backoff.append(
                discount * ngrams.followers[contexts] / ngrams.count[contexts]
            )
            state_count = state_count + len(contexts)
            lower_counts = ngrams.count
            self._memory += 1
        self._arcs = pd.Index(np.concatenate(labels))
        self._weight = np.concatenate(weights)
        self._target = np.concatenate(targets)
        self._failure = np.concatenate(failure)
        self._backoff = np.log10(np.concatenate([[1.0], *backoff[1:]]))

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        Tokens are split into lanes that are scored in lockstep. A state depends only on the last
        n-1 tokens, so starting each lane that many tokens early reproduces a sequential scan.
        """
        scores = np.empty(len(tokens))
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        for step in range(-self._memory, min(_LANE_TOKENS, len(tokens))):
            active = slice(*np.searchsorted(lane_starts + step, [0, len(tokens)]))
            positions = lane_starts[active] + step
            weights, states[active] = self._follow(states[active], tokens[positions])
            if step >= 0:
                scores[positions] = weights
        return scores

    def _follow(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until each token matches; return total weights and target states."""
        arcs = self._arcs.get_indexer(states * self._tokens + tokens)
        weights = self._weight[arcs]
        targets = self._target[arcs]
        failed = np.flatnonzero(arcs < 0)
        if len(failed):
            lower_weights, targets[failed] = self._follow(
                self._failure[states[failed]], tokens[failed]
            )
            weights[failed] = self._backoff[states[failed]] + lower_weights
        return weights, targets
