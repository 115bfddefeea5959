"""SQL expressions for bucketing timestamps into fixed intervals.

A tick is the number of whole steps since the Unix epoch, so results do not depend on the session time zone.
"""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def floor_div(dividend: str, divisor: int) -> str:
    """Divide and round towards negative infinity, unlike Spark's `div`, which truncates towards zero."""
    return f"((({dividend}) - pmod({dividend}, {divisor}L)) div {divisor}L)"


def floor_tick(ts: str, step_seconds: int) -> str:
    return floor_div(f"unix_micros({ts})", step_seconds * MICROS_PER_SECOND)


def ceil_tick(ts: str, step_seconds: int, offset_seconds: int = 0) -> str:
    """Return the first tick at or after `ts` plus `offset_seconds`."""
    shift_micros = (offset_seconds + step_seconds) * MICROS_PER_SECOND - 1
    return floor_div(
        f"unix_micros({ts}) + {shift_micros}L", step_seconds * MICROS_PER_SECOND
    )


def tick_to_timestamp(tick: str, step_seconds: int) -> str:
    return f"timestamp_seconds({tick} * {step_seconds}L)"


def floor_to_step(ts: str, step_seconds: int) -> str:
    """Round `ts` down to the start of its interval."""
    return tick_to_timestamp(floor_tick(ts, step_seconds), step_seconds)
