"""Read and write the JSON engine config for a recommender server's cross-occurrence model.

Only the ``algorithm`` section is used, and omitted settings keep their defaults::

    {"algorithm": {
        "indicators": [{"name": "read-big"}, {"name": "author", "maxCorrelatorsPerItem": 256}],
        "maxCorrelatorsPerEventType": 512,
        "maxEventsPerEventType": 512,
        "maxQueryEvents": 100,
        "blacklistIndicators": ["read-big"],
        "rankings": [{"type": "hot", "indicatorNames": ["read-big"], "duration": "180 days"}]}}

The first indicator is the primary one.
"""

import re
from dataclasses import replace

from pyspark.sql import SparkSession

from nextread.functions.engagement import AUTHOR, ITEM_EVENTS
from nextread.settings import CooccurrenceSettings
from nextread.sources import files
from nextread.sources.inputs import InvalidInputError


def read_engine_config(
    spark: SparkSession,
    path: str,
    defaults: CooccurrenceSettings = CooccurrenceSettings(),
) -> CooccurrenceSettings:
    """Load settings from a config file; raise ``InvalidInputError`` if invalid or unsupported."""
    try:
        settings = _parse_algorithm(
            files.read_json(spark, str(path))["algorithm"], defaults
        )
        _validate_settings(settings)
    except (LookupError, TypeError, ValueError) as exc:
        raise InvalidInputError(
            f"{path} is not a usable engine configuration: {exc!r}"
        ) from exc
    return settings


def write_engine_config(
    spark: SparkSession, path: str, settings: CooccurrenceSettings
) -> None:
    """Write settings in the format that ``read_engine_config`` expects."""
    indicator_names = dict.fromkeys([settings.primary, *settings.correlators])
    ranking = {
        "type": "hot",
        "indicatorNames": settings.trending_events(),
        "duration": f"{settings.trending_days} days",
    }
    algorithm = {
        "indicators": [
            {"name": name, "maxCorrelatorsPerItem": settings.correlators.get(name, 0)}
            for name in indicator_names
        ],
        "maxEventsPerEventType": settings.training_targets,
        "maxQueryEvents": settings.query_events,
        "blacklistIndicators": settings.blacklist,
        "rankings": [ranking],
    }
    files.write_json(spark, str(path), {"algorithm": algorithm})


def _parse_algorithm(
    algorithm: dict, settings: CooccurrenceSettings
) -> CooccurrenceSettings:
    if "indicators" in algorithm:
        default_cap = algorithm.get(
            "maxCorrelatorsPerEventType", max(settings.correlators.values())
        )
        indicators = algorithm["indicators"]
        caps = {
            entry["name"]: entry.get("maxCorrelatorsPerItem", default_cap)
            for entry in indicators
        }
        settings = replace(settings, primary=indicators[0]["name"], correlators=caps)
    if "rankings" in algorithm:
        if [ranking["type"] for ranking in algorithm["rankings"]] != ["hot"]:
            raise ValueError("there must be one ranking, of type hot")
        ranking = algorithm["rankings"][0]
        duration = ranking.get("duration", f"{settings.trending_days} days")
        if not (days_match := re.fullmatch(r"(\d+) ?d(ays?)?", duration)):
            raise ValueError(f"the duration {duration!r} is not in whole days")
        event_names = tuple(ranking.get("indicatorNames", ()))
        settings = replace(
            settings, trending_days=int(days_match[1]), trending_indicators=event_names
        )
    return replace(
        settings,
        blacklist=tuple(algorithm.get("blacklistIndicators", settings.blacklist)),
        training_targets=algorithm.get(
            "maxEventsPerEventType", settings.training_targets
        ),
        query_events=algorithm.get("maxQueryEvents", settings.query_events),
    )


def _validate_settings(settings: CooccurrenceSettings) -> None:
    item_events = {settings.primary, *settings.blacklist, *settings.trending_events()}
    if unknown_events := (item_events | settings.correlators.keys() - {AUTHOR}) - {
        *ITEM_EVENTS
    }:
        raise ValueError(f"{sorted(unknown_events)} are not events on articles")
    limits = settings.training_targets, settings.query_events, settings.trending_days
    if min(limits) < 1 or min(settings.correlators.values()) < 0:
        raise ValueError("limits must be positive")
