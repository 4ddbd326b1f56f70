"""Hiring process configuration: stage labels, funnel steps and the staleness threshold for time in a stage."""

from dataclasses import dataclass

from hirelens.functions.times import SECONDS_PER_DAY


@dataclass(frozen=True)
class Step:
    """A funnel step. A candidate reaches it when one of their events has any of its labels."""

    name: str
    labels: tuple[str, ...]


@dataclass(frozen=True)
class StageModel:
    """A tracking system's stage label configuration, accepted by every operator that reads stage labels."""

    # Non-terminal stages, in process order.
    active: tuple[str, ...] = (
        "Sourced",
        "Contacted",
        "Recruiter Screen",
        "Hiring Manager",
        "Panel",
        "Offer",
    )
    # Terminal stages, which end a candidate's history.
    hired: str = "Hired"
    rejected: str = "Rejected"
    withdrawn: str = "Withdrawn"
    # The panel stage requires scorecards, and the offer stage must precede a hire.
    panel: str = "Panel"
    offer: str = "Offer"
    # The tracking system's sentinel value for an unrecognized label.
    invalid_mark: str = "InvalidStage"
    funnel: tuple[Step, ...] = (
        Step("sourced", ("Sourced",)),
        Step("contacted", ("Contacted",)),
        Step("screen", ("Recruiter Screen",)),
        Step("interview", ("Hiring Manager", "Panel")),
        Step("offer", ("Offer",)),
        Step("hired", ("Hired",)),
    )
    stale_after_days: int = 7

    @property
    def terminal(self) -> tuple[str, ...]:
        return (self.hired, self.rejected, self.withdrawn)

    @property
    def valid(self) -> tuple[str, ...]:
        return self.active + self.terminal

    @property
    def exits(self) -> tuple[Step, ...]:
        return (
            Step("rejected", (self.rejected,)),
            Step("withdrawn", (self.withdrawn,)),
        )

    @property
    def steps(self) -> tuple[Step, ...]:
        """The funnel's steps followed by its exits."""
        return self.funnel + self.exits

    @property
    def stale_after_seconds(self) -> int:
        return self.stale_after_days * SECONDS_PER_DAY

    def labels_of(self, step_name: str) -> tuple[str, ...]:
        return {step.name: step.labels for step in self.steps}[step_name]


STAGES = StageModel()
