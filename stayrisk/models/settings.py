"""Hyperparameter settings, with one immutable dataclass per model family."""

from dataclasses import dataclass
from typing import ClassVar, Literal

BALANCED = "balanced"
PENALTIES = ("l1", "l2")
MODEL_FAMILIES = ("logistic", "ridge", "rbf")

# Explicit (survivor, death) weights, or "balanced" to give both classes the same total weight.
ClassWeight = tuple[float, float] | Literal["balanced"]


@dataclass(frozen=True)
class Logistic:
    """Logistic regression minimising `penalty(w) + c * sum(weight * log(1 + exp(-y * w.x)))`.

    The penalty is the L1 norm of the coefficients ('l1'), half their squared L2 norm ('l2'), or
    disabled (None).
    """

    penalty: str | None = "l2"
    c: float = 1.0
    class_weight: ClassWeight = (1.0, 1.0)

    zero_is_positive: ClassVar[bool] = False
    reported_as: ClassVar[str] = "penalty string, c double"

    def __post_init__(self) -> None:
        _require_positive("C", self.c)
        if self.penalty not in (*PENALTIES, None):
            raise ValueError(
                f"Unknown penalty {self.penalty!r}; choose from l1, l2 and None"
            )
        if isinstance(self.class_weight, str):
            if self.class_weight != BALANCED:
                raise ValueError(f"Unknown class weighting {self.class_weight!r}")
        else:
            _require_positive("A class weight", min(self.class_weight))


@dataclass(frozen=True)
class _Ridge:
    c: float = 1.0

    zero_is_positive: ClassVar[bool] = True

    def __post_init__(self) -> None:
        _require_positive("C", self.c)

    @property
    def alpha(self) -> float:
        """The L2 regularisation strength, relative to the sum of squared errors."""
        return 1 / (2 * self.c)


@dataclass(frozen=True)
class LinearRidge(_Ridge):
    """Ridge regression on the signed label, equivalent to kernel ridge with a linear kernel."""

    reported_as: ClassVar[str] = "c double"


@dataclass(frozen=True)
class RbfRidge(_Ridge):
    """Ridge regression on the signed label with the kernel `exp(-gamma * squared distance)`.

    More `landmarks` improve the approximation, especially for large gamma, but time and memory
    grow quadratically with the landmark count.
    """

    gamma: float = 0.1
    landmarks: int = 768

    reported_as: ClassVar[str] = "c double, gamma double"

    def __post_init__(self) -> None:
        super().__post_init__()
        _require_positive("Gamma", self.gamma)
        _require_positive("The number of landmarks", self.landmarks)


Setting = Logistic | LinearRidge | RbfRidge


@dataclass(frozen=True)
class Grid:
    """Hyperparameter grid for one of `MODEL_FAMILIES`. Fields that do not apply are ignored."""

    model: str = "logistic"
    c_values: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
    penalties: tuple[str, ...] = PENALTIES
    class_weight: ClassWeight = Logistic.class_weight
    gammas: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0)
    landmarks: int = RbfRidge.landmarks

    def __post_init__(self) -> None:
        if not self.settings():
            raise ValueError("A grid needs at least one setting")

    def settings(self) -> tuple[Setting, ...]:
        """Return all settings by ascending C, then by ascending gamma or in `penalties` order."""
        c_values, gammas = (
            sorted(map(float, values)) for values in (self.c_values, self.gammas)
        )
        match self.model:
            case "logistic":
                return tuple(
                    Logistic(p, c, self.class_weight)
                    for c in c_values
                    for p in self.penalties
                )
            case "ridge":
                return tuple(map(LinearRidge, c_values))
            case "rbf":
                return tuple(
                    RbfRidge(c, gamma, self.landmarks)
                    for c in c_values
                    for gamma in gammas
                )
        raise ValueError(
            f"Unknown model {self.model!r}; choose from {', '.join(MODEL_FAMILIES)}"
        )


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


def _require_positive(name: str, value: float) -> None:
    if not value > 0:
        raise ValueError(f"{name} must be positive, not {value}")
