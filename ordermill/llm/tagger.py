"""A character-level bidirectional LSTM with CRF transitions (Lample et al., NAACL 2016), in NumPy.

Arrays are time-major, with the batch of windows on the last axis. Tag 0 means outside any span.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import numpy as np

# Windows of `WINDOW` characters start every `_STRIDE` characters.
WINDOW, _STRIDE = 160, 128
_OVERLAP = WINDOW - _STRIDE
_WINDOWS_AT_A_TIME = 512

PADDING, _BLANK, _LOWER, _UPPER, _OTHER = range(5)
_NUM_SYMBOLS = 128
# With clipped transition scores, a high-confidence emission alone determines its tag, which keeps decoding cheap.
_TRANSITION_LIMIT = 1.0
_TRAINING_MARGIN = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and Adam training hyperparameters."""

    hidden: int = 12
    embedding: int = 8
    steps: int = 300
    batch: int = 24
    learning_rate: float = 0.04
    seed: int = 0


class Weights(NamedTuple):
    """Model parameters or their gradients. `gates` and `output` have one matrix per direction."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A trained sequence tagger. Tag `i + 1` marks the characters in a span of kind `kinds[i]`.

    `shortest` maps each kind to its minimum span length in characters. Shorter spans are discarded as noise.
    """

    kinds: tuple[str, ...]
    weights: Weights
    shortest: Mapping[str, float] = field(default_factory=dict)

    def spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        """Predict the `(kind, start, end)` spans of each text independently.

        Scores are linearly interpolated where two windows overlap. Viterbi decoding then finds a single path through
        the whole text, so a span may cross any number of windows.
        """
        spans_by_text = [[] for _ in texts]
        if not self.kinds or not texts:
            return spans_by_text
        padded_lengths = np.array(
            [-(-(_OVERLAP + len(text)) // _STRIDE) * _STRIDE for text in texts]
        )
        offsets = np.cumsum(padded_lengths) - padded_lengths + _OVERLAP
        stream = np.full(padded_lengths.sum() + _OVERLAP, PADDING, np.uint8)
        for offset, text in zip(offsets, texts):
            stream[offset : offset + len(text)] = symbols(text)

        tags = np.zeros(len(stream), np.uint8)
        positions, scores = map(np.concatenate, zip(*self._doubtful_characters(stream)))
        tags[positions] = viterbi_decode(positions, scores, self.weights.transitions)
        boundaries = np.flatnonzero(tags[1:] != tags[:-1]) + 1
        for start, end, text in zip(
            boundaries,
            boundaries[1:],
            np.searchsorted(offsets, boundaries, side="right") - 1,
        ):
            kind = self.kinds[tags[start] - 1] if tags[start] else None
            if kind and end - start >= self.shortest.get(kind, 0):
                spans_by_text[text].append(
                    (kind, int(start - offsets[text]), int(end - offsets[text]))
                )
        return spans_by_text

    def _doubtful_characters(
        self, stream: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and scores of the characters that may have a nonzero tag on the best path.

        A character is pruned if tag 0 leads by more than any two transitions can offset, because the best path then
        assigns it tag 0 regardless of its neighbours.
        """
        transitions = self.weights.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        blend_weights = np.linspace(0, 1, _OVERLAP, dtype=np.float32)[:, None, None]
        windows = np.lib.stride_tricks.sliding_window_view(stream, WINDOW)[::_STRIDE]
        last_tail = np.zeros((_OVERLAP, len(transitions), 1), np.float32)
        for batch_start in range(0, len(windows), _WINDOWS_AT_A_TIME):
            batch = np.ascontiguousarray(
                windows[batch_start : batch_start + _WINDOWS_AT_A_TIME].T
            )
            scores, tails = np.split(compute_emissions(self.weights, batch), [_STRIDE])
            prev_tails = np.concatenate([last_tail, tails[..., :-1]], axis=2)
            last_tail = tails[..., -1:]
            scores[:_OVERLAP] = prev_tails + blend_weights * (
                scores[:_OVERLAP] - prev_tails
            )
            is_candidate = (
                (scores[:, 1:] + max_gain[1:, None]).max(axis=1) >= scores[:, 0]
            ) & (batch[:_STRIDE] != PADDING)
            window, t = np.nonzero(is_candidate.T)
            yield (batch_start + window) * _STRIDE + t, scores[t, :, window]


def symbols(text: str) -> np.ndarray:
    """Encode each character as an input symbol: `0` for any digit, itself for other visible ASCII, else its class."""
    return _build_symbol_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def viterbi_decode(
    positions: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode all runs of consecutive positions at once, assuming tag 0 on both sides of each run."""
    starts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
    lengths = np.diff(starts, append=len(positions))
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    n_active_runs = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.uint8)
    best_scores[starts] += transitions[0]
    for step in range(1, len(n_active_runs)):
        indices = starts[: n_active_runs[step]] + step
        path_scores = best_scores[indices - 1, :, None] + transitions
        backpointers[indices] = path_scores.argmax(axis=1)
        best_scores[indices] += path_scores.max(axis=1)
    tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in reversed(range(1, len(n_active_runs))):
        indices = starts[: n_active_runs[step]] + step
        tags[indices - 1] = backpointers[indices, tags[indices]]
    return tags


def compute_emissions(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Compute the emission score of each tag at each time step of each window."""
    return _compute_tag_scores(
        weights, _iter_lstm_steps(weights, windows), *windows.shape
    )


def fit(
    windows: np.ndarray,
    tags: np.ndarray,
    kinds: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on windows of symbols and their tags, with one window per row."""
    rng = np.random.default_rng(training.seed)
    hidden_size = training.hidden
    n_tags = len(kinds) + 1
    gates = rng.normal(
        0, 0.25, (2, 4 * hidden_size, hidden_size + training.embedding + 1)
    )
    gates[:, hidden_size : 2 * hidden_size, -1] = np.linspace(0.5, 2, hidden_size)
    initial_params = (
        rng.normal(0, 0.3, (_NUM_SYMBOLS, training.embedding)),
        gates,
        rng.normal(0, 0.2, (2, n_tags, hidden_size)),
    )
    weights = Weights(
        *(
            param.astype(np.float32)
            for param in (*initial_params, 3 * np.eye(n_tags)[0], np.eye(n_tags))
        )
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, training.steps + 1 if kinds else 0):
        batch_indices = rng.integers(len(windows), size=training.batch)
        _, grads = loss_and_gradients(
            weights, windows[batch_indices].T, tags[batch_indices].T
        )
        clip_scale = 1 / max(
            1.0, float(np.sqrt(sum((grad**2).sum() for grad in grads)))
        )
        learning_rate = training.learning_rate * min(
            1.0, 3 * (1 - (step - 1) / training.steps)
        )
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * ((clip_scale * grad) ** 2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
        np.clip(
            weights.transitions,
            -_TRANSITION_LIMIT,
            _TRANSITION_LIMIT,
            out=weights.transitions,
        )
    # Give unseen symbols the whitespace embedding, since their random initial values would produce arbitrary tags.
    weights.embedding[np.setdiff1d(np.arange(_NUM_SYMBOLS), windows)] = (
        weights.embedding[_BLANK]
    )
    return Tagger(tuple(kinds), weights)


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the loss and its gradients using backpropagation through time.

    The loss is the mean CRF negative log-likelihood per window, with a margin for incorrect tags.
    """
    steps = list(_iter_lstm_steps(weights, windows))
    hidden_size = weights.output.shape[2]
    loss, d_scores, d_transitions = _crf_loss_and_gradients(
        _compute_tag_scores(weights, steps, *windows.shape), weights.transitions, tags
    )
    d_emissions = np.stack([d_scores, d_scores[::-1]], axis=1)
    inputs, gates, prev_cells, cell_tanh, outputs = map(np.stack, zip(*steps))
    input_gate, forget_gate, output_gate, cell_candidate = np.split(gates, 4, axis=2)
    d_gates = np.stack(
        [
            2 * input_gate * (1 - input_gate) * cell_candidate,
            2 * forget_gate * (1 - forget_gate) * prev_cells,
            2 * output_gate * (1 - output_gate) * cell_tanh,
            (1 - cell_candidate**2) * input_gate,
        ],
        axis=2,
    )
    d_outputs = weights.output.mT @ d_emissions
    d_hidden_d_cell = output_gate * (1 - cell_tanh**2)
    d_inputs = np.empty_like(inputs)
    d_cell = 0
    d_hidden = 0
    for t in reversed(range(len(steps))):
        d_hidden = d_hidden + d_outputs[t]
        d_cell = d_cell + d_hidden * d_hidden_d_cell[t]
        d_gates[t] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_inputs[t] = weights.gates.mT @ d_gates[t].reshape(gates.shape[1:])
        d_hidden = d_inputs[t, :, :hidden_size]
        d_cell = d_cell * forget_gate[t]

    d_embedding = np.zeros_like(weights.embedding)
    np.add.at(
        d_embedding,
        windows,
        (d_inputs[:, 0, hidden_size:-1] + d_inputs[::-1, 1, hidden_size:-1]).mT,
    )
    d_gate_weights = (d_gates.reshape(gates.shape) @ inputs.mT).sum(axis=0)
    d_output_weights = (d_emissions @ outputs.mT).sum(axis=0)
    return loss, Weights(
        d_embedding,
        d_gate_weights,
        d_output_weights,
        d_scores.sum(axis=(0, 2)),
        d_transitions,
    )


def _iter_lstm_steps(
    weights: Weights, windows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's inputs, gates, previous cell state, tanh of the cell state and output, for both directions."""
    hidden_size = weights.output.shape[2]
    dtype = weights.gates.dtype
    output = cell = np.zeros((2, hidden_size, windows.shape[1]), dtype)
    ones = np.ones((2, 1, windows.shape[1]), dtype)
    for step_symbols in np.stack([windows, windows[::-1]], axis=1):
        inputs = np.concatenate(
            [output, weights.embedding.take(step_symbols, axis=0).mT, ones], axis=1
        )
        gates = weights.gates @ inputs
        # The sigmoid is a rescaled tanh, so one call activates all four gates.
        np.tanh(gates, out=gates)
        gates[:, : 3 * hidden_size] += 1
        gates[:, : 3 * hidden_size] *= 0.5
        input_gate, forget_gate, output_gate, cell_candidate = (
            gates[:, start : start + hidden_size]
            for start in range(0, 4 * hidden_size, hidden_size)
        )
        prev_cell = cell
        cell = forget_gate * cell + input_gate * cell_candidate
        cell_tanh = np.tanh(cell)
        output = output_gate * cell_tanh
        yield inputs, gates, prev_cell, cell_tanh, output


def _compute_tag_scores(
    weights: Weights, steps, seq_len: int, batch_size: int
) -> np.ndarray:
    scores = np.empty((seq_len, len(weights.bias), batch_size), weights.bias.dtype)
    scores[:] = weights.bias[:, None]
    for t, (*_, output) in enumerate(steps):
        forward, backward = weights.output @ output
        scores[t] += forward
        scores[seq_len - 1 - t] += backward
    return scores


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using the scaled forward-backward algorithm."""
    one_hot_tags = np.eye(len(transitions), dtype=scores.dtype)[tags].mT
    scores = scores + _TRAINING_MARGIN * (1 - one_hot_tags)
    scores -= scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in reversed(range(1, len(exp_scores))):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    batch_size = tags.shape[1]
    return (
        float(loss) / batch_size,
        (forward * backward - one_hot_tags) / batch_size,
        (expected_counts - observed_counts) / batch_size,
    )


@cache
def _build_symbol_table() -> np.ndarray:
    def encode_character(character: str) -> int:
        if character.isdecimal():
            return ord("0")
        if "!" <= character <= "~":
            return ord(character)
        if character.isalpha():
            return _UPPER if character.isupper() else _LOWER
        return _BLANK if character.isspace() else _OTHER

    return np.array([encode_character(chr(code)) for code in range(1 << 16)], np.uint8)
