"""A character-level BiLSTM-CRF (Lample et al., NAACL 2016), implemented in NumPy.

Tags follow the BIO scheme: 0 is outside any span (O), and span kind k uses 2k + 1 (B) and 2k + 2 (I). Array
axes are ordered (step, direction, feature, window), though some arrays omit axes.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablemates.llm.batches import (
    FlatView,
    code_points,
    lengths_to_offsets,
    offsets_to_row_indices,
    pad_rows,
    row_sums,
)
from tablemates.llm.pii_patterns import Span

Example = tuple[str, Sequence[Span]]

# Each window scores only its core. The margins provide context and are scored by the adjacent windows.
CORE, MARGIN = 320, 32
# Rows of this many floats fill whole cache lines. A power of two would cause cache conflicts between rows.
WINDOWS_AT_ONCE, _CACHE_LINE = 528, 64
TRAINING_STEPS = 800
TRAINING_WINDOW = 96
TRAINING_BATCH = 48
LEARNING_RATE, MAX_GRADIENT_NORM = 0.02, 1.0
# Transition scores are clipped so that characters where the O tag clearly scores highest can skip decoding.
MAX_TRANSITION = 1.0

# Case is folded, digits share one symbol, and non-ASCII characters share another. The last symbol marks text boundaries.
_EDGE, _N_SYMBOLS = 129, 130
_FOLDED = {
    **dict(zip(string.ascii_uppercase, string.ascii_lowercase)),
    **dict.fromkeys(string.digits, "0"),
}
_FOLDED |= {"\t": " ", "\r": "\n"}
_SYMBOLS = np.array(
    [ord(_FOLDED.get(chr(code), chr(code))) for code in range(_EDGE)], np.uint8
)


class Weights(NamedTuple):
    """All model parameters. The gate biases are learned as part of the embedding."""

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray


class _LstmStep(NamedTuple):
    carried: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class SpanTagger:
    """A trained model for the given ``kinds`` of spans."""

    kinds: tuple[str, ...]
    weights: Weights

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        steps: int = TRAINING_STEPS,
        hidden_size: int = 16,
        seed: int = 0,
    ) -> "SpanTagger":
        """Maximize the likelihood of the labeled spans with Adam, on windows sampled from the concatenated texts."""
        kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
        if not kinds:
            raise ValueError("The examples hold no labelled span")
        symbols, offsets = _symbols(pa.array([text for text, _ in examples]))
        tags = np.zeros(len(symbols), np.intp)
        for text_start, (_, spans) in zip(offsets + 1, examples):
            for kind, start, end in spans:
                tags[text_start + start : text_start + end] = 2 * kinds.index(kind) + 2
                tags[text_start + start] -= 1

        rng = np.random.default_rng(seed)
        weights = init_weights(2 * len(kinds) + 1, hidden_size, rng)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            positions = (
                rng.integers(len(tags), size=TRAINING_BATCH)
                + np.arange(TRAINING_WINDOW)[:, None]
            ) % len(tags)
            _, gradients = loss_and_gradients(
                weights, symbols[positions], tags[positions]
            )
            grad_norm = float(np.sqrt(sum(np.square(grad).sum() for grad in gradients)))
            step_size = (
                LEARNING_RATE
                * min(1, 2 * (1 - step / (steps + 1)))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                gradient *= MAX_GRADIENT_NORM / max(grad_norm, MAX_GRADIENT_NORM)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            np.clip(
                weights.transitions,
                -MAX_TRANSITION,
                MAX_TRANSITION,
                out=weights.transitions,
            )
        return cls(kinds, weights)

    def find(self, texts: pa.Array, min_log_odds: float = -np.inf) -> list[list[Span]]:
        """Return the spans on each text's best tag path whose log-odds versus O tags are at least ``min_log_odds``.

        The LSTM runs on overlapping windows, and each character is scored by the window whose core contains
        it. A single Viterbi path is then decoded over the full text, so a span may cross any number of windows.
        """
        symbols, offsets = _symbols(texts)
        positions, scores = self._doubtful_scores(symbols, offsets)
        tags = viterbi_decode(positions, scores, self.weights.transitions)
        positions = positions[tags > 0]
        scores = scores[tags > 0]
        tags = tags[tags > 0]
        kinds = (tags - 1) // 2
        span_offsets = np.flatnonzero(
            (tags % 2 == 1)
            | (np.diff(positions, prepend=-1) > 1)
            | (np.diff(kinds, prepend=-1) != 0)
        )
        rows = np.searchsorted(offsets, positions[span_offsets], "right") - 1
        starts = positions[span_offsets] - offsets[rows] - 1
        lengths = np.diff(span_offsets, append=len(positions))
        spans_by_text = [[] for _ in range(len(texts))]
        meets_threshold = (
            _log_odds(scores, tags, span_offsets, self.weights.transitions)
            >= min_log_odds
        )
        for row, kind, start, length in np.column_stack(
            [rows, kinds[span_offsets], starts, lengths]
        )[meets_threshold].tolist():
            spans_by_text[row].append(Span(self.kinds[kind], start, start + length))
        return spans_by_text

    def _doubtful_scores(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate positions that may belong to a span, with their tag scores.

        Positions where the O tag leads by more than the two adjacent transitions can offset are pruned,
        because the best path is guaranteed to tag them O.
        """
        transitions = self.weights.transitions
        max_gains = (transitions[:, 1:] - transitions[:, :1]).max(axis=0) + (
            transitions[1:] - transitions[:1]
        ).max(axis=1)
        window_offsets = lengths_to_offsets(-(-(np.diff(offsets) - 2) // CORE))
        rows = offsets_to_row_indices(window_offsets)
        core_starts = (
            offsets[rows] + 1 + CORE * (np.arange(len(rows)) - window_offsets[rows])
        )
        candidates = [
            (np.empty(0, np.int64), np.empty((0, len(transitions)), np.float32))
        ]
        for batch_start in range(0, len(rows), WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + WINDOWS_AT_ONCE)
            left_bounds = offsets[rows[batch]]
            right_bounds = offsets[rows[batch] + 1] - 1
            positions = np.clip(
                core_starts[batch] + np.arange(-MARGIN, CORE + MARGIN)[:, None],
                left_bounds,
                right_bounds,
            )
            scores = predict_tag_scores(self.weights, symbols.take(positions))
            positions = positions[MARGIN:-MARGIN]
            is_candidate = (
                (scores[:, 1:] + max_gains[:, None]).max(axis=1) >= scores[:, 0]
            ) & (positions < right_bounds)
            windows, steps = np.nonzero(is_candidate.T)
            candidates.append((positions[steps, windows], scores[steps, :, windows]))
        positions, scores = zip(*candidates)
        return np.concatenate(positions), np.concatenate(scores)


def predict_tag_scores(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the tag scores for each window's core. A window must lie in one text, padded with boundary symbols.

    The scores match the training forward pass, but no activations are saved for backpropagation, so all work is
    done in place and stays in the CPU cache. Each direction stops at the end of the core. Gates and hidden states
    are stored at twice their value, which saves a pass over them.
    """
    (_, n_tags, hidden_size), n_windows = weights.emission.shape, symbols.shape[1]
    sequences = np.stack([symbols, symbols[::-1]], axis=1)[:-MARGIN]
    is_text_start = (
        np.diff((sequences == _EDGE).view(np.int8), axis=0, append=np.int8(1)) < 0
    )
    gate_weights = weights.gates.reshape(2, 4, hidden_size, -1).swapaxes(0, 1).copy()
    gate_weights[..., :hidden_size] /= 2
    embedding = weights.embedding.T.copy()
    emission = weights.emission / 2

    inputs = _aligned_zeros((2, gate_weights.shape[-1], n_windows), gate_weights.dtype)
    state = _aligned_zeros((5, 2, hidden_size, n_windows), gate_weights.dtype)
    emission_scores = np.empty(
        (2, len(sequences) - MARGIN, n_tags, n_windows), gate_weights.dtype
    )
    (
        (input_gate, forget_gate, output_gate, cell_candidate, cell),
        gates,
        sigmoid_gates,
    ) = (state, state[:4], state[:3])
    hidden, embedded = np.split(inputs, [hidden_size], axis=1)
    for step, needs_reset in enumerate(is_text_start.any(axis=(1, 2)).tolist()):
        if needs_reset:
            directions, windows = is_text_start[step].nonzero()
            hidden[directions, :, windows] = cell[directions, :, windows] = 0
        embedded[:] = embedding.take(sequences[step], axis=0).mT
        np.tanh(np.matmul(gate_weights, inputs, out=gates), out=gates)
        sigmoid_gates += 1
        cell *= forget_gate
        cell += np.multiply(input_gate, cell_candidate, out=cell_candidate)
        cell *= 0.5
        np.multiply(output_gate, np.tanh(cell, out=cell_candidate), out=hidden)
        if step >= MARGIN:
            np.matmul(emission, hidden, out=emission_scores[:, step - MARGIN])
    scores, backward_scores = emission_scores
    scores += backward_scores[::-1]
    scores += weights.tag_bias
    return scores


def viterbi_decode(
    positions: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode all runs of consecutive ``positions`` at once, assuming an O tag before and after each run."""
    starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    has_next = np.append(np.diff(positions) == 1, False)
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, np.int8)
    best_scores[starts] += transitions[0]
    frontiers = [starts]
    while len(frontier := frontiers[-1][has_next[frontiers[-1]]] + 1):
        path_scores = best_scores[frontier - 1, :, None] + transitions
        backpointers[frontier] = path_scores.argmax(axis=1)
        best_scores[frontier] += path_scores.max(axis=1)
        frontiers.append(frontier)
    tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for frontier in frontiers[:0:-1]:
        tags[frontier - 1] = backpointers[frontier, tags[frontier]]
    return tags


def init_weights(
    n_tags: int, hidden_size: int, draw: np.random.Generator, embedding_size: int = 8
) -> Weights:
    """Initialize small random weights. The first embedding feature starts at 1 and acts as the forget gate bias."""
    embedding = draw.normal(0, 0.5, (embedding_size, _N_SYMBOLS))
    gates = draw.normal(
        0,
        (hidden_size + embedding_size) ** -0.5,
        (2, 4 * hidden_size, hidden_size + embedding_size),
    )
    embedding[0], gates[:, hidden_size : 2 * hidden_size, hidden_size] = 1, 1
    emission = draw.normal(0, hidden_size**-0.5, (2, n_tags, hidden_size))
    params = (
        embedding,
        gates,
        emission,
        3 * np.eye(n_tags, 1),
        np.zeros((n_tags, n_tags)),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the per-character negative log-likelihood of ``tags`` and its gradients (backpropagation through time)."""
    steps = list(_run_bilstm(weights, symbols))
    loss, d_scores, d_transitions = _crf_forward_backward(
        _tag_scores(weights, steps, symbols.shape), tags, weights.transitions
    )
    state_masks, inputs, gates, prev_cells, tanh_cells, hiddens = map(
        np.stack, zip(*steps)
    )
    hidden_size = hiddens.shape[2]
    input_gate, forget_gate, output_gate, cell_candidate = np.split(gates, 4, axis=2)
    d_emission_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hiddens = weights.emission.mT @ d_emission_scores
    d_hidden_d_cell = output_gate * (1 - tanh_cells * tanh_cells)
    # Local gradients: each gate's derivative times the value it multiplies. The loop applies the upstream gradient.
    sigmoid_gates = gates[:, :, : 3 * hidden_size]
    d_gates = np.concatenate(
        [2 * sigmoid_gates * (1 - sigmoid_gates), 1 - cell_candidate * cell_candidate],
        axis=2,
    )
    d_gates *= np.concatenate(
        [cell_candidate, prev_cells, tanh_cells, input_gate], axis=2
    )
    d_inputs = np.empty_like(inputs)
    d_hidden = 0
    d_cell = 0
    for step in reversed(range(len(steps))):
        d_hidden = d_hidden + d_hiddens[step]
        d_cell = d_cell + d_hidden * d_hidden_d_cell[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_inputs[step] = weights.gates.mT @ d_gates[step]
        d_hidden = d_inputs[step, :, :hidden_size] * state_masks[step]
        d_cell = d_cell * forget_gate[step] * state_masks[step]
    d_embedded = (
        d_inputs[:, 0, hidden_size:] + d_inputs[::-1, 1, hidden_size:]
    ).swapaxes(0, 1)
    gradients = Weights(
        embedding=np.array(
            [
                np.bincount(symbols.ravel(), feature.ravel(), _N_SYMBOLS)
                for feature in d_embedded
            ]
        ),
        gates=(d_gates @ inputs.mT).sum(axis=0),
        emission=(d_emission_scores @ hiddens.mT).sum(axis=0),
        tag_bias=d_scores.sum(axis=(0, 2))[:, None],
        transitions=d_transitions,
    )
    return loss / tags.size, Weights(*(grad / tags.size for grad in gradients))


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that SIMD loads do not span two cache lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][:n_bytes].view(dtype).reshape(shape)
    )


def _log_odds(
    scores: np.ndarray,
    tags: np.ndarray,
    span_offsets: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return each span's path score minus the score of tagging all its characters O."""
    relative_transitions = transitions - transitions[0, 0]
    prev_tags = np.roll(tags, 1)
    bounds = np.append(span_offsets, len(tags))
    prev_tags[span_offsets] = 0
    score_diffs = (
        scores[np.arange(len(tags)), tags]
        - scores[:, 0]
        + relative_transitions[prev_tags, tags]
    )
    return row_sums(score_diffs, bounds) + relative_transitions[tags[bounds[1:] - 1], 0]


def _symbols(texts: pa.Array) -> FlatView:
    """Encode texts as model symbols, with a boundary symbol before and after each text."""
    characters, offsets = code_points(texts)
    return pad_rows(_SYMBOLS.take(characters, mode="clip"), offsets, [_EDGE], [_EDGE])


def _run_bilstm(weights: Weights, symbols: np.ndarray) -> Iterator[_LstmStep]:
    """Run both LSTM directions over all windows at once. Boundary symbols reset the state, so padding has no effect."""
    hidden_size = weights.emission.shape[2]
    hidden = cell = np.zeros((2, hidden_size, symbols.shape[1]), weights.gates.dtype)
    for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
        state_mask = (step_symbols != _EDGE).astype(cell.dtype)[:, None]
        hidden = hidden * state_mask
        prev_cell = cell * state_mask
        inputs = np.concatenate(
            [hidden, weights.embedding.take(step_symbols, axis=1).swapaxes(0, 1)],
            axis=1,
        )
        gates = weights.gates @ inputs
        np.tanh(gates, out=gates)
        # The sigmoid is a scaled and shifted tanh, so one call covers the three gates and the cell candidate.
        sigmoid_gates = gates[:, : 3 * hidden_size]
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        input_gate, forget_gate, output_gate, cell_candidate = gates.reshape(
            2, 4, hidden_size, -1
        ).swapaxes(0, 1)
        cell = forget_gate * prev_cell
        cell += input_gate * cell_candidate
        tanh_cell = np.tanh(cell)
        hidden = output_gate * tanh_cell
        yield _LstmStep(state_mask, inputs, gates, prev_cell, tanh_cell, hidden)


def _tag_scores(
    weights: Weights, steps: Iterator[_LstmStep], shape: tuple[int, int]
) -> np.ndarray:
    scores = np.tile(weights.tag_bias, (shape[0], 1, shape[1]))
    for position, step in enumerate(steps):
        forward_scores, backward_scores = weights.emission @ step.hidden
        scores[position] += forward_scores
        scores[-1 - position] += backward_scores
    return scores


def _crf_forward_backward(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm and return the loss and its gradients for the scores and transitions."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty_like(exp_scores[:, :1])
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_scores /= normalizers
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])
    one_hot_tags = np.eye(len(exp_transitions), dtype=scores.dtype)[tags].mT
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        expected_counts - observed_counts,
    )
