"""Early stopping for any model trained in epochs."""

from collections.abc import Iterable
from itertools import islice
from typing import NamedTuple

from tickerlake.plans.forecast.packed import Forecaster

MAX_EPOCHS = 100
PATIENCE = 15


class Epoch(NamedTuple):
    """The model after an epoch, with its training and validation MSE in scaled units."""

    model: Forecaster
    train_loss: float
    validation_loss: float


class TrainingRun(NamedTuple):
    """The training history and the earliest epoch with the lowest validation loss."""

    epochs: list[Epoch]
    best: Epoch


def run_with_early_stopping(
    epochs: Iterable[Epoch], max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE
) -> TrainingRun:
    """Train until validation loss has not improved for ``patience`` consecutive epochs, up to ``max_epochs``."""
    history, best_index = [], 0
    for index, epoch in enumerate(islice(epochs, max_epochs)):
        history.append(epoch)
        if epoch.validation_loss < history[best_index].validation_loss:
            best_index = index
        if index - best_index >= patience:
            break
    return TrainingRun(history, history[best_index])
