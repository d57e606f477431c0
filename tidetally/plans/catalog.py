"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidetally.plans.delivery import queries as delivery
from tidetally.plans.enrichment import queries as enrichment
from tidetally.plans.files import queries as files
from tidetally.plans.hosts import queries as hosts
from tidetally.plans.learning import queries as learning
from tidetally.plans.sketches import queries as sketches
from tidetally.plans.words import queries as words

Plan = Callable[..., DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (files, words, enrichment, hosts, delivery, sketches, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def stores_output(plan: Plan) -> bool:
    return "output" in inspect.signature(plan).parameters
