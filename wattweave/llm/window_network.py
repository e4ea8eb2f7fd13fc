"""A neural network that predicts a masked token from its left and right context.

Each context position has its own embedding table, and the summed embeddings pass through a ReLU. The softmax is
factored into a frequency class and the token within that class (Goodman, "Classes for Fast Maximum Entropy
Training", 2001), which gives normalised probabilities at a fraction of the cost of a full softmax.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wattweave.llm.arrays import run_start_mask

N_CLASSES = 32


@dataclass(frozen=True)
class WindowNetwork:
    """A masked token model over a fixed context window.

    Token ids are ordered by descending frequency, and ``class_offsets`` partitions them into classes. The id after
    the last token is the padding id. The rows of ``weights`` hold the embeddings for each context position, then
    the output weights for the classes and for the tokens. The last column holds the output biases.
    """

    radius: int
    class_offsets: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, radius: int, width: int
    ) -> "WindowNetwork":
        """Initialise a network that approximates the unigram distribution. ``counts`` must be positive and descending."""
        cumulative_mass = np.cumsum(np.sqrt(counts))
        offsets = np.append(
            np.flatnonzero(
                run_start_mask(
                    np.ceil(cumulative_mass / cumulative_mass[-1] * N_CLASSES)
                )
            ),
            len(counts),
        )
        biases = np.log(np.concatenate([np.add.reduceat(counts, offsets[:-1]), counts]))
        weights = np.random.default_rng(0).normal(
            0, 0.1, (2 * radius * (len(counts) + 1) + len(biases), width + 1)
        )
        weights[-len(biases) :, -1] = biases
        return cls(radius, offsets, weights.astype(np.float32))

    def windows(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the embedding row indices of each token's context within its own text, with shape (positions, tokens)."""
        pad_id = int(self.class_offsets[-1])
        radius = self.radius
        padded_ids = np.insert(token_ids, np.repeat(offsets, radius), pad_id)
        centres = np.flatnonzero(padded_ids != pad_id)
        shifts = [*range(-radius, 0), *range(1, radius + 1)]
        return np.stack(
            [
                padded_ids[centres + shift] + position * (pad_id + 1)
                for position, shift in enumerate(shifts)
            ]
        )

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each target given its context window."""
        hidden = self._hidden(windows)
        log_probs = np.zeros(len(targets))
        for examples, output_rows, labels in self._choices(targets):
            logits = self._logits(hidden[examples], output_rows)
            target_logits = logits[labels, np.arange(len(labels))]
            log_probs[examples] += target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def learn(
        self,
        windows: np.ndarray,
        targets: np.ndarray,
        grad_sq_sums: np.ndarray,
        rate: float,
    ) -> None:
        """Take one AdaGrad ascent step on the targets' log-likelihood. ``grad_sq_sums`` accumulates the squared gradients."""

        def apply_gradient(rows: slice | np.ndarray, gradient: np.ndarray) -> None:
            grad_sq_sums[rows] = total = grad_sq_sums[rows] + gradient**2
            self.weights[rows] += rate * gradient / np.sqrt(total)

        hidden = self._hidden(windows)
        hidden_grad = np.zeros_like(hidden)
        for examples, output_rows, labels in self._choices(targets):
            logit_grad = np.exp(self._logits(hidden[examples], output_rows))
            logit_grad /= -logit_grad.sum(axis=0)
            logit_grad[labels, np.arange(len(labels))] += 1
            hidden_grad[examples] += logit_grad.T @ self.weights[output_rows]
            apply_gradient(output_rows, logit_grad @ hidden[examples])
        hidden_grad *= hidden > 0
        hidden_grad[:, -1] = 0
        order = np.argsort(rows := windows.ravel())
        group_starts = np.flatnonzero(run_start_mask(rows[order]))
        apply_gradient(
            rows[order[group_starts]],
            np.add.reduceat(hidden_grad[order % len(targets)], group_starts),
        )

    def _hidden(self, windows: np.ndarray) -> np.ndarray:
        hidden = np.maximum(sum(self.weights.take(rows, axis=0) for rows in windows), 0)
        hidden[:, -1] = 1
        return hidden

    def _logits(self, hidden: np.ndarray, output_rows: slice) -> np.ndarray:
        logits = self.weights[output_rows] @ hidden.T
        logits -= logits.max(axis=0)
        return logits

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice | np.ndarray, slice, np.ndarray]]:
        """Yield the example indices, output rows and labels for the class softmax and each within-class softmax."""
        first_token_row = len(self.weights) - self.class_offsets[-1]
        n_classes = len(self.class_offsets) - 1
        target_classes = np.repeat(
            np.arange(n_classes, dtype=np.uint8), np.diff(self.class_offsets)
        )[targets]
        yield slice(None), slice(
            first_token_row - n_classes, first_token_row
        ), target_classes
        class_counts = np.bincount(target_classes, minlength=n_classes)
        examples_by_class = np.split(
            np.argsort(target_classes, kind="stable"), np.cumsum(class_counts)[:-1]
        )
        for examples, (low, high) in zip(
            examples_by_class, pairwise(self.class_offsets), strict=True
        ):
            if len(examples) and high - low > 1:
                yield examples, slice(
                    first_token_row + low, first_token_row + high
                ), targets[examples] - low
