"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

With two tags, and every sequence padded with outside tags, the transition matrix reduces to two
parameters: a `bias` for each inside tag and a `coupling` for each pair of consecutive inside tags.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word's features are the word itself and its prefixes of these lengths.
STEM_LENGTHS = range(4, 9)

# Clip scores to this magnitude to avoid overflow in exp(); probabilities have already saturated at 0 or 1.
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class TokenSequences:
    """Flattened sequences: `tokens` holds each token's `vocabulary` index, and `owners` its sequence id."""

    vocabulary: pa.Array
    tokens: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> TokenSequences:
        """Build sequences from one list of words per text, ignoring case."""
        encoded = words.flatten().dictionary_encode()
        return cls(
            pc.utf8_lower(encoded.dictionary),
            encoded.indices.to_numpy(),
            words.value_parent_indices().to_numpy(),
        )

    def features(self) -> list[pa.Array]:
        """Return one array per feature type, with a value for each vocabulary word; a space marks the end of a word."""
        terminated_words = pc.binary_join_element_wise(self.vocabulary, "", " ")
        return [
            terminated_words,
            *(
                pc.utf8_slice_codeunits(terminated_words, 0, length)
                for length in STEM_LENGTHS
            ),
        ]

    def feature_numbers(self, known_features: pa.Array) -> np.ndarray:
        """Map `features` to indices in `known_features`; unknown features map to `len(known_features)`."""
        return np.array(
            [
                pc.index_in(values, known_features)
                .fill_null(len(known_features))
                .to_numpy()
                for values in self.features()
            ]
        )


@dataclass(frozen=True)
class Tagger:
    """A CRF model: inside-tag emission `weights` for `features`, plus the two transition scores."""

    features: Sequence[str]
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the marginal probability that each token is inside a span, given its full sequence."""
        feature_ids = sequences.feature_numbers(pa.array(self.features, pa.string()))
        scores = np.append(self.weights, 0)[feature_ids].sum(axis=0) + self.bias
        return forward_backward(
            scores[sequences.tokens], sequences.owners, self.coupling
        )[0]

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        tags: np.ndarray,
        l2_penalty: float = 0.05,
        n_iterations: int = 40,
    ) -> Tagger:
        """Maximize the L2-regularized log-likelihood of boolean `tags` using Rprop.

        Only features that occur inside a span get a weight, which keeps the model small.
        """
        inside_word_ids = np.unique(sequences.tokens[tags])
        features = (
            pa.concat_arrays(
                [values.take(inside_word_ids) for values in sequences.features()]
            )
            .unique()
            .sort()
        )
        feature_ids = sequences.feature_numbers(features)
        vocab_size = len(sequences.vocabulary)
        n_inside_pairs = np.count_nonzero(
            tags[1:] & tags[:-1] & (sequences.owners[1:] == sequences.owners[:-1])
        )

        initial_params = np.r_[
            np.zeros(len(features)),
            np.log((tags.sum() + 1e-3) / (len(tags) + 1e3)),
            0.0,
        ]
        params = initial_params.copy()
        step_sizes = np.full(len(initial_params), 0.2)
        direction = np.zeros(len(initial_params))
        for _ in range(n_iterations):
            scores = np.append(params[:-2], 0)[feature_ids].sum(axis=0) + params[-2]
            token_probs, pair_probs = forward_backward(
                scores[sequences.tokens], sequences.owners, params[-1]
            )
            word_grad = np.bincount(sequences.tokens, tags - token_probs, vocab_size)
            feature_grad = sum(
                np.bincount(ids, word_grad, len(features) + 1)[:-1]
                for ids in feature_ids
            )
            gradient = np.r_[
                feature_grad, word_grad.sum(), n_inside_pairs - pair_probs.sum()
            ] - l2_penalty * (params - initial_params)
            sign_agreement = np.sign(gradient) * direction
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
                1,
            )
            direction = np.where(sign_agreement < 0, 0, np.sign(gradient))
            params += step_sizes * direction
        return cls(
            features.to_pylist(), params[:-2], float(params[-2]), float(params[-1])
        )


def forward_backward(
    scores: np.ndarray, sequence_ids: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inside-tag marginals for each token and for each adjacent pair within a sequence."""
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    same_sequence = sequence_ids[1:] == sequence_ids[:-1]
    # A transition factor of 1 at sequence boundaries keeps the sequences independent.
    transitions = np.where(same_sequence, np.exp(coupling), 1.0)
    forward = _forward_odds(odds * np.append(1, transitions), odds, np.ones(len(odds)))
    backward = _forward_odds(
        (odds * np.append(transitions, 1))[::-1], odds[::-1], np.ones(len(odds))
    )[::-1]
    token_odds = forward * backward / odds
    pair_weights = forward[:-1] * transitions * backward[1:]
    return token_odds / (1 + token_odds), same_sequence * pair_weights / (
        1 + forward[:-1] + backward[1:] + pair_weights
    )


def _forward_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve the forward recurrence on odds, x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1), starting at x = 0.

    Two steps compose into one of the same form, so a recursive prefix scan replaces a per-token loop.
    """
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    odds = np.empty(len(a))
    odds[odd] = _forward_odds(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_odds = odds[1:-1:2]
    odds[0], odds[2::2] = b[0], (a[2::2] * prev_odds + b[2::2]) / (
        c[2::2] * prev_odds + 1
    )
    return odds
