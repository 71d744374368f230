"""Parse NAME=VALUE job options, which set plain parameters or fields of dataclass parameters."""

import inspect
import json
from collections.abc import Callable, Mapping
from dataclasses import fields, is_dataclass, replace
from typing import Any, NamedTuple, get_origin

TEXT_TYPES = (str, str | None)
PLAIN_TYPES = (*TEXT_TYPES, int, float, bool, tuple[int, ...])


class Option(NamedTuple):
    """The parameter an option sets, directly or through a dataclass field, and its value type."""

    parameter: inspect.Parameter
    value_type: Any


def get_job_options(job: Callable) -> dict[str, Option]:
    """Return a job's options by name, excluding its `*_dir` parameters."""
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(parameter.default):
            for field in fields(parameter.default):
                options[field.name] = Option(parameter, field.type)
        elif parameter.annotation in PLAIN_TYPES and not name.endswith("_dir"):
            options[name] = Option(parameter, parameter.annotation)
    return options


def parse_job_arguments(
    job: Callable, raw_options: Mapping[str, str]
) -> dict[str, Any]:
    """Parse option strings into the job's keyword arguments. List values are comma-separated."""
    options, arguments = get_job_options(job), {}
    for name, text in raw_options.items():
        parameter, value_type = options[name]
        value = _parse_option_value(text, value_type)
        if is_dataclass(parameter.default):
            value = replace(
                arguments.get(parameter.name, parameter.default), **{name: value}
            )
        arguments[parameter.name] = value
    return arguments


def _parse_option_value(text: str, value_type: Any) -> Any:
    if value_type in TEXT_TYPES:
        return text
    items = tuple(map(_parse_scalar, text.split(",")))
    return items if get_origin(value_type) is tuple or len(items) > 1 else items[0]


def _parse_scalar(text: str) -> Any:
    try:
        return json.loads(text.lower())
    except ValueError:
        return text
