"""Constants of the film-return pipeline, in one frozen object.

Every job takes its rules from here, so a run at another threshold, cut-off
year or budget floor is a parameter change rather than a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Cleaning rules for titles.
    country_text: str = "us"            # substring of `country`, any case
    min_year: int = 1979                # year value at least this
    min_budget: int = 2_000_000         # budget value at least this
    currency_prefix: str = "$"          # only dollar budgets are comparable

    # Return thresholds in percent; a title succeeds at T when ROI >= T.
    default_threshold: int = 100
    thresholds: tuple[int, ...] = (0, 55, 100)

    # Roles left out of the success baseline (appearances, not work).
    excluded_roles: tuple[str, ...] = ("self", "archive_footage")
    # Roles turned into weight columns, in output order.
    pivot_roles: tuple[str, ...] = ("actor", "director", "writer", "composer", "producer")
    # Roles a valid credit line may carry, after normalisation.
    known_roles: tuple[str, ...] = (
        "actor", "director", "writer", "producer", "composer",
        "cinematographer", "editor", "production_designer", "self", "archive_footage",
    )

    # Modelling.
    predictors: tuple[str, ...] = (
        "actor_weight", "director_weight", "writer_weight",
        "producer_weight", "genre_weight", "production_co_weight",
    )
    label: str = "success_flag"
    holdout_after_year: int = 2018      # year > this is the final hold-out
    split_seed: int = 123
    # md5('<seed>:<id>') below this hex text puts a title in the test part
    # (0x547ae147 / 2**32 is about 0.33).
    test_md5_below: str = "547ae147"
    tree_depth: dict = field(default_factory=lambda: {0: 2, 55: 4, 100: 4})
    # Predictors kept after the significance step, per threshold.
    reduced_predictors: dict = field(default_factory=lambda: {
        0: ("actor_weight", "writer_weight", "producer_weight", "production_co_weight"),
        55: ("actor_weight", "director_weight", "writer_weight",
             "producer_weight", "genre_weight", "production_co_weight"),
        100: ("actor_weight", "writer_weight", "producer_weight",
              "genre_weight", "production_co_weight"),
    })
    significance_alpha: float = 0.05
    tree_max_bins: int = 512
    density_bins: int = 10

    # Standard deviations below this count as zero when standardising.
    zero_sd: float = 1e-9


SETTINGS = Settings()
