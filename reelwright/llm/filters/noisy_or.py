"""Fit logistic sentence scores to document-level labels using noisy-or aggregation.

A score ``p`` is represented by its hazard ``-log(1 - p)``, as hazards are additive under noisy-or.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwright.llm.arrays import run_start_mask, list_offsets, offsets_to_row_indices

STEPS = 400
LEARNING_RATE = 0.2
# L1 penalty, which prunes redundant cues whose documents are already explained by other cues.
REGULARIZATION = 0.1
# Fraction of cues dropped at each step (Srivastava et al. 2014). Toxic cues tend to co-occur, so
# without dropout one would absorb all the weight and the others would score as clean in isolation.
DROPOUT = 0.3
# Baseline log-odds of a sentence. Hazards are relative to this baseline, so sentences without cues
# never raise a document's score, however many there are.
BIAS = -9.0
_INITIAL_LEAK = -5.0


class Bags(NamedTuple):
    """Labelled documents as bags of sentences. Only sentences containing a cue are included."""

    label: np.ndarray
    bag_of_sentence: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Bags":
        """Build bags from the label ``y`` and parallel list columns ``sentence`` and ``cue``."""
        sentences = table["sentence"].combine_chunks()
        cues = table["cue"].combine_chunks()
        bag_indices = offsets_to_row_indices(list_offsets(cues))
        is_new_sentence = run_start_mask(bag_indices, sentences.flatten().to_numpy())
        return cls(
            table["y"].to_numpy(),
            bag_indices[is_new_sentence],
            is_new_sentence.cumsum() - 1,
            cues.flatten().to_numpy(),
        )


class NoisyOrModel(NamedTuple):
    """Per-cue log-odds ``weights`` and the ``leak``, the log-odds of a toxic label without cues."""

    weights: np.ndarray
    leak: float

    def hazards(
        self, sentence_indices: np.ndarray, cue_indices: np.ndarray, n_sentences: int
    ) -> np.ndarray:
        """Compute each sentence's hazard from parallel arrays of sentence and cue indices."""
        log_odds = BIAS + np.bincount(
            sentence_indices, self.weights[cue_indices], n_sentences
        )
        return np.logaddexp(0, log_odds) - np.logaddexp(0, BIAS)

    def noisy_or(self, total_hazards: np.ndarray) -> np.ndarray:
        """Convert each document's summed sentence hazards into a document score."""
        return -np.expm1(-total_hazards - np.logaddexp(0, self.leak))


def score_cues(
    counts: np.ndarray, class_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cue's G statistic and a smoothed probability that it makes a document toxic.

    ``counts`` holds each cue's clean and toxic document frequencies, and ``class_totals`` the class
    sizes. The statistic is 0 for cues that are not overrepresented in toxic documents.
    """
    class_priors = class_totals / max(1, class_totals.sum())
    observed = np.stack([counts, class_totals[:, None] - counts])
    expected = observed.sum(axis=1, keepdims=True) * class_priors[:, None]
    ratio = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    g_statistic = 2 * (observed * np.log(ratio)).sum(axis=(0, 1))
    strength = (counts[1] - expected[0, 1]) / (expected[0, 0] + 10)
    return np.where(strength > 0, g_statistic, 0), strength


def fit(bags: Bags, strength: np.ndarray) -> NoisyOrModel:
    """Minimize the L1-regularized log loss with Adam, initialized from each cue's ``strength``."""
    weights = np.log(strength / (1 - strength)) - BIAS
    params = np.append(weights.clip(0), _INITIAL_LEAK)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    rng = np.random.default_rng(0)
    for step in range(STEPS):
        keep_mask = (rng.random(len(strength)) >= DROPOUT)[bags.cue]
        masked_bags = bags._replace(
            sentence=bags.sentence[keep_mask], cue=bags.cue[keep_mask]
        )
        grad = gradient(NoisyOrModel(params[:-1], params[-1]), masked_bags)
        grad[:-1] += REGULARIZATION
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        params -= (
            LEARNING_RATE
            * (1 - step / STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
        params[:-1] = params[:-1].clip(0)
    return NoisyOrModel(params[:-1], float(params[-1]))


def gradient(model: NoisyOrModel, bags: Bags) -> np.ndarray:
    """Return the gradient of the total log loss with respect to the weights and the leak."""
    hazards = model.hazards(bags.sentence, bags.cue, len(bags.bag_of_sentence))
    total_hazards = np.bincount(bags.bag_of_sentence, hazards, len(bags.label))
    bag_grad = 1 - bags.label / model.noisy_or(total_hazards)
    sentence_grad = bag_grad[bags.bag_of_sentence] * -np.expm1(
        -hazards - np.logaddexp(0, BIAS)
    )
    weight_grad = np.bincount(
        bags.cue, sentence_grad[bags.sentence], len(model.weights)
    )
    return np.append(weight_grad, bag_grad.sum() / (1 + np.exp(-model.leak)))
