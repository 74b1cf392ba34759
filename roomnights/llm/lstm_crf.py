"""A character-level bidirectional LSTM with a linear-chain CRF output layer, implemented in NumPy.

The architecture follows Lample et al., "Neural Architectures for Named Entity Recognition" (NAACL 2016), scaled
down so that inference can cover every character of a corpus. Array axes are ordered (position, direction, feature,
sequence), so each time step takes only a few large vectorised operations. Tag 0 means "outside any span".

The activations are hard sigmoid and hard tanh, since clipping costs a tenth as much as an exponential. The input
and forget gates are coupled (CIFG), which saves a gate and keeps the cell state between -1 and 1; see Greff et al.,
"LSTM: A Search Space Odyssey" (2017).
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]

# One code per ASCII character, plus one shared by all non-ASCII characters.
ALPHABET = 129

# Each embedding sums a character vector and a character-class vector, so rare letters start out like other letters.
_CHAR_CLASS = np.arange(ALPHABET)
for _members in (
    string.ascii_lowercase + chr(128),
    string.ascii_uppercase,
    string.digits,
    "\n\t\x0b\x0c\r",
):
    _CHAR_CLASS[list(map(ord, _members))] = ord(_members[0])


def init_weights(
    tags: int, hidden: int, embedding: int, random: np.random.Generator
) -> Weights:
    """Initialise the weights. ``gates`` is ordered input, output, candidate, with the bias in its last column."""
    gate_weights = random.normal(
        0, 1 / np.sqrt(hidden + embedding), (2, 3 * hidden, hidden + embedding + 1)
    )
    gate_weights[:, :hidden, -1] = np.linspace(0, -0.75, hidden)
    weights = {
        "families": random.normal(0, 1, (ALPHABET, embedding)),
        "characters": np.zeros((ALPHABET, embedding)),
        "gates": gate_weights,
        "output": random.normal(0, 0.3, (2, tags, hidden)),
        "bias": np.zeros((tags, 1)),
        "transitions": np.zeros((tags, tags)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_emissions(weights: Weights, char_ids: np.ndarray) -> np.ndarray:
    """Compute the emission score of each tag at each position of ``char_ids``.

    This is an in-place version of ``_iter_bilstm_steps``, with the hard sigmoid's slope and offset folded into
    the gate weights.
    """
    hidden_size = weights["output"].shape[2]
    batch_size = char_ids.shape[1]
    embeddings = weights["families"][_CHAR_CLASS] + weights["characters"]
    emissions = np.tile(weights["bias"], (len(char_ids), 1, batch_size))
    scaled_weights = weights["gates"].copy()
    scaled_weights[:, : 2 * hidden_size] *= 0.5
    scaled_weights[:, : 2 * hidden_size, -1] += 0.5
    for gate_weights, output_weights, direction in zip(
        scaled_weights, weights["output"], (1, -1), strict=True
    ):
        inputs, gates, cell = (
            np.zeros((n_rows, batch_size), embeddings.dtype)
            for n_rows in (gate_weights.shape[1], 3 * hidden_size, hidden_size)
        )
        (input_gate, output_gate, candidate), sigmoid_gates, hidden = (
            np.split(gates, 3),
            gates[: 2 * hidden_size],
            inputs[:hidden_size],
        )
        inputs[-1] = 1
        for step_ids, step_emissions in zip(
            char_ids[::direction], emissions[::direction], strict=True
        ):
            inputs[hidden_size:-1] = embeddings.take(step_ids, axis=0).T
            np.matmul(gate_weights, inputs, out=gates)
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            candidate.clip(-1, 1, out=candidate)
            candidate -= cell
            candidate *= input_gate
            cell += candidate
            np.multiply(cell, output_gate, out=hidden)
            step_emissions += output_weights @ hidden
    return emissions


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tag path for each sequence, using the Viterbi algorithm."""
    paths = np.zeros((len(emissions), emissions.shape[2]), np.int8)
    candidate_indices = np.flatnonzero(_may_contain_spans(emissions, transitions))
    path_scores = emissions.take(candidate_indices, axis=2)
    for step in range(1, len(path_scores)):
        path_scores[step] += (
            path_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    tags = paths[-1, candidate_indices] = path_scores[-1].argmax(axis=0)
    for step in reversed(range(len(path_scores) - 1)):
        tags = paths[step, candidate_indices] = (
            path_scores[step] + transitions[:, tags]
        ).argmax(axis=0)
    return paths


def fit(
    weights: Weights,
    char_ids: np.ndarray,
    tags: np.ndarray,
    n_steps: int,
    random: np.random.Generator,
) -> Weights:
    """Train with Adam on random mini-batches, using gradient clipping and a learning rate that decays to zero."""
    batch_size = 32
    max_lr = 0.03
    beta1 = 0.9
    beta2 = 0.99
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, n_steps + 1):
        batch_indices = random.integers(char_ids.shape[1], size=batch_size)
        _, gradients = compute_loss_and_gradients(
            weights, char_ids[:, batch_indices], tags[:, batch_indices]
        )
        norm = max(
            1.0,
            float(np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))),
        )
        lr = max_lr * min(1.0, 2 * (1 - step / (n_steps + 1)))
        for name, gradient in gradients.items():
            first_moments[name] = (
                beta1 * first_moments[name] + (1 - beta1) * gradient / norm
            )
            second_moments[name] = (
                beta2 * second_moments[name] + (1 - beta2) * (gradient / norm) ** 2
            )
            denominator = np.sqrt(second_moments[name] / (1 - beta2**step)) + 1e-6
            weights[name] -= lr * first_moments[name] / (1 - beta1**step) / denominator
        weights["characters"] *= 1 - lr
    return weights


def compute_loss_and_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the negative log-likelihood of ``tags`` and its gradients, using backpropagation through time."""
    inputs, gates, cells, hidden = map(
        np.stack, zip(*_iter_bilstm_steps(weights, char_ids), strict=True)
    )
    direction_scores = weights["output"] @ hidden
    emissions = direction_scores[:, 0] + direction_scores[::-1, 1] + weights["bias"]
    loss, d_emissions, d_transitions = _compute_crf_gradients(
        emissions, weights["transitions"], tags
    )

    d_direction_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_gates = _compute_gate_gradients(
        weights["gates"], gates, cells, weights["output"].mT @ d_direction_scores
    )
    d_embeddings = weights["gates"][:, :, hidden.shape[2] : -1].mT @ d_gates
    d_embeddings = (d_embeddings[:, 0] + d_embeddings[::-1, 1]).transpose(1, 0, 2)
    return loss, {
        "families": np.column_stack(
            [
                np.bincount(_CHAR_CLASS[char_ids.ravel()], d.ravel(), ALPHABET)
                for d in d_embeddings
            ]
        ),
        "characters": np.column_stack(
            [np.bincount(char_ids.ravel(), d.ravel(), ALPHABET) for d in d_embeddings]
        ),
        "gates": (d_gates @ inputs.mT).sum(axis=0),
        "output": (d_direction_scores @ hidden.mT).sum(axis=0),
        "bias": d_emissions.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }


def _may_contain_spans(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return False where the best path is provably all tag 0: no run of other tags outweighs its transition cost."""
    relative_transitions = transitions - transitions[0, 0]
    enter_score = relative_transitions[0, 1:].max()
    continue_score = relative_transitions[1:, 1:].max()
    exit_score = relative_transitions[1:, 0].max()
    gains = emissions[:, 1:].max(axis=1) - emissions[:, 0]
    for step in range(1, len(gains)):
        gains[step] += np.maximum(gains[step - 1] + continue_score, enter_score)
    return (gains.max(axis=0) + exit_score >= 0) | (gains[-1] >= 0)


def _iter_bilstm_steps(
    weights: Weights, char_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run both directions at once, yielding each step's inputs, gates, cell state and hidden state."""
    hidden_size = weights["output"].shape[2]
    embeddings = weights["families"][_CHAR_CLASS] + weights["characters"]
    bidirectional_ids = np.stack([char_ids, char_ids[::-1]], axis=1)
    hidden = cell = np.zeros((2, hidden_size, char_ids.shape[1]), embeddings.dtype)
    ones = np.ones_like(hidden[:, :1])
    for step_ids in bidirectional_ids:
        inputs = np.concatenate(
            [hidden, embeddings.take(step_ids, axis=0).mT, ones], axis=1
        )
        gates = weights["gates"] @ inputs
        # A hard sigmoid is a scaled and shifted hard tanh, so one clip covers all gates.
        gates.clip(-1, 1, out=gates)
        gates[:, : 2 * hidden_size] *= 0.5
        gates[:, : 2 * hidden_size] += 0.5
        cell = cell + gates[:, :hidden_size] * (gates[:, 2 * hidden_size :] - cell)
        hidden = cell * gates[:, hidden_size : 2 * hidden_size]
        yield inputs, gates, cell, hidden


def _compute_gate_gradients(
    gate_weights: np.ndarray, gates: np.ndarray, cells: np.ndarray, d_hidden: np.ndarray
) -> np.ndarray:
    """Compute the gate pre-activation gradients at every step from the upstream hidden-state gradients."""
    input_gate, output_gate, candidate = np.split(gates, 3, axis=2)
    previous_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    local_gradients = [
        ((input_gate > 0) & (input_gate < 1)) * (candidate - previous_cells) / 2,
        ((output_gate > 0) & (output_gate < 1)) * cells / 2,
        (abs(candidate) < 1) * input_gate,
    ]
    d_gates = np.concatenate(local_gradients, axis=2)
    forget_gate = 1 - input_gate
    recurrent_weights = gate_weights[:, :, : cells.shape[2]].mT.copy()
    d_hidden_next = 0
    d_cell = 0
    for step in reversed(range(len(gates))):
        d_state = d_hidden[step] + d_hidden_next
        d_cell = d_cell + d_state * output_gate[step]
        d_gates[step] *= np.concatenate([d_cell, d_state, d_cell], axis=1)
        d_hidden_next = recurrent_weights @ d_gates[step]
        d_cell = d_cell * forget_gate[step]
    return d_gates


def _compute_crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients (expected minus observed counts) using scaled forward-backward."""
    exp_emissions = np.exp(emissions, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for step in range(len(emissions)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_emissions /= scales
    for step in reversed(range(len(emissions) - 1)):
        backward[step] = exp_transitions @ (
            exp_emissions[step + 1] * backward[step + 1]
        )

    one_hot_tags = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        np.float64
    )
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot_tags * emissions).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - one_hot_tags).astype(emissions.dtype),
        expected_transitions - observed_transitions,
    )
