"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.  Money is kept as
decimals (exact) and only cast to double when a value is published; rounded
means use integer arithmetic so that ties round half-up exactly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal types used for money: amounts as delivered (up to six
# decimals) and amounts in cents.
AMOUNT_TYPE = "decimal(24,6)"
CENTS_TYPE = "decimal(24,2)"
# Hour of the day at which a drop is applied; a drop's run time is its date
# at this hour.
RUN_HOUR = 6


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# failures


def fail_when(condition: Column, message: Column | str, value: Column) -> Column:
    """Return ``value``, or fail the Spark job when ``condition`` holds.

    The check runs inside the executors while the data streams past, so a
    bad row stops the whole job instead of being dropped silently.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)


def require_not_null(c: str | Column, what: str) -> Column:
    c = col_(c)
    return fail_when(c.isNull(), f"null {what}", c)


# --------------------------------------------------------------------------
# dates and times


def strict_date(c: str | Column, fmt: str, what: str) -> Column:
    """Parse text into a date with ``fmt``; null stays null, garbage fails.

    ``d/M/yyyy`` accepts ``3/4/1990`` and ``03/04/1990`` and rejects
    ``31/02/1990`` because Spark resolves dates strictly.
    """
    c = col_(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt)).cast("date")
    return fail_when(
        c.isNotNull() & parsed.isNull(),
        F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'")),
        parsed,
    )


_TIME_RE = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"


def _time_parts(c: Column) -> tuple[Column, Column, Column]:
    h = F.regexp_extract(c, _TIME_RE, 1)
    m = F.regexp_extract(c, _TIME_RE, 2)
    s = F.regexp_extract(c, _TIME_RE, 4)
    return (
        F.when(h != "", h.cast("int")),
        F.when(m != "", m.cast("int")),
        F.when(h != "", F.coalesce(F.when(s != "", s.cast("int")), F.lit(0))),
    )


def normalize_time(c: str | Column, what: str = "time") -> Column:
    """Bring ``H:mm`` or ``HH:mm:ss`` text to ``HH:mm:ss``; bad text fails."""
    c = col_(c)
    # Work on the captured text: padding and concatenation stay cheap,
    # where a formatted string per row does not.
    h = F.regexp_extract(c, _TIME_RE, 1)
    m = F.regexp_extract(c, _TIME_RE, 2)
    s = F.regexp_extract(c, _TIME_RE, 4)
    valid = (h != "") & (h.cast("int") < 24) & (m.cast("int") < 60) & ((s == "") | (s.cast("int") < 60))
    text = F.concat(F.lpad(h, 2, "0"), F.lit(":"), m, F.lit(":"), F.when(s == "", F.lit("00")).otherwise(s))
    return fail_when(
        c.isNotNull() & ~F.coalesce(valid, F.lit(False)),
        F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'")),
        F.when(c.isNotNull(), text),
    )


def seconds_of_day(c: str | Column) -> Column:
    """Seconds since midnight of an ``HH:mm[:ss]`` text."""
    h, m, s = _time_parts(col_(c))
    return h * 3600 + m * 60 + s


def minutes_of_day(c: str | Column) -> Column:
    """Minutes since midnight, seconds ignored."""
    h, m, _ = _time_parts(col_(c))
    return h * 60 + m


def is_overnight(departure: str | Column, arrival: str | Column) -> Column:
    """True when the arrival time of day is earlier than the departure."""
    return seconds_of_day(arrival) < seconds_of_day(departure)


def flight_duration_min(departure: str | Column, arrival: str | Column) -> Column:
    """Minutes from departure to arrival, wrapping past midnight.

    Counts minute boundaries (seconds ignored) and adds a day when the
    arrival, seconds included, is earlier than the departure.
    """
    base = minutes_of_day(arrival) - minutes_of_day(departure)
    wrap = F.when(is_overnight(departure, arrival), F.lit(1440)).otherwise(F.lit(0))
    return (base + wrap).cast("bigint")


def run_timestamp(drop_date: str | Column) -> Column:
    """Run time of a drop: its date at 06:00:00, without a time zone."""
    d = col_(drop_date)
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(RUN_HOUR), F.lit(0), F.lit(0)
    )


def lit_date(d: date | str) -> Column:
    return F.lit(d if isinstance(d, date) else date.fromisoformat(d))


def completed_years(birth: str | Column, as_of: date | str | Column) -> Column:
    """Whole years from ``birth`` to ``as_of``, truncated toward zero.

    Someone born on 29 February turns a year older on 1 March in non-leap
    years.  A birth after ``as_of`` gives minus the completed years the
    other way, so less than a year gives 0.
    """
    b = col_(birth)
    a = as_of if isinstance(as_of, Column) else lit_date(as_of)

    def years(lo: Column, hi: Column) -> Column:
        before_birthday = (F.month(hi) < F.month(lo)) | (
            (F.month(hi) == F.month(lo)) & (F.dayofmonth(hi) < F.dayofmonth(lo))
        )
        return F.year(hi) - F.year(lo) - F.when(before_birthday, 1).otherwise(0)

    return F.when(b <= a, years(b, a)).otherwise(-years(a, b)).cast("int")


# Upper bounds (inclusive) and labels of the seven age bands; a null age
# falls through to the last band.
AGE_BANDS = (
    (17, "<18"),
    (24, "18-24"),
    (34, "25-34"),
    (44, "35-44"),
    (54, "45-54"),
    (64, "55-64"),
)
OLDEST_BAND = "65+"


def age_bracket(age: str | Column) -> Column:
    a = col_(age)
    expr = None
    for upper, label in AGE_BANDS:
        expr = (F.when if expr is None else expr.when)(a <= upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def iso_weekday(d: str | Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(col_(d)) + 1).cast("bigint")


def weekday_name(d: str | Column) -> Column:
    return F.date_format(col_(d), "EEEE")


def month_text(d: str | Column) -> Column:
    return F.date_format(col_(d), "yyyy-MM")


# --------------------------------------------------------------------------
# money and exact rounding


def parse_amount(c: str | Column, what: str = "amount") -> Column:
    """Decimal text to an exact decimal; null stays null, and garbage or more than six decimals fail."""
    c = col_(c)
    parsed = c.try_cast(AMOUNT_TYPE)
    return fail_when(
        c.isNotNull() & (parsed.isNull() | (parsed != c.try_cast("decimal(38,18)"))),
        F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'")),
        parsed,
    )


def exact_amount(c: str | Column) -> Column:
    """A double amount back to the exact decimal it was parsed from."""
    return col_(c).cast(AMOUNT_TYPE)


def to_cents(amount: Column, rate: Column) -> Column:
    """``amount * rate`` rounded half-up to cents, exactly."""
    return F.round(amount * rate, 2).cast(CENTS_TYPE)


def money(c: str | Column) -> Column:
    """Round an exact decimal half-up to cents and publish it as a double."""
    return F.round(col_(c), 2).cast("double")


def div_half_up(num: str | Column, den: str | Column) -> Column:
    """Integer quotient of two integral columns, rounded half away from zero.

    Exact for any size that fits the type; null when ``den`` is 0 or null.
    """
    n, d = col_(num), col_(den)
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    # exact integer division: subtract the remainder, then divide
    q = ((a - a % b) / b).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -q).otherwise(q))


def mean_half_up(total: str | Column, count: str | Column, scale: int) -> Column:
    """``total / count`` rounded half-up to ``scale`` decimals, as a double.

    ``total`` is an exact decimal or integer; the division is done on
    integers so that a tie such as 54.605 always rounds to 54.61.
    """
    t = col_(total)
    unit = 10**scale
    scaled = (t * F.lit(unit)).cast("decimal(38,0)")
    q = div_half_up(scaled, col_(count).cast("decimal(38,0)"))
    return (q.cast("double") / F.lit(float(unit))).cast("double")


def ratio_half_up(num: str | Column, den: str | Column, factor: int, scale: int) -> Column:
    """``factor * num / den`` rounded half-up to ``scale`` decimals."""
    unit = 10**scale
    n = (col_(num) * F.lit(factor * unit)).cast("decimal(38,0)")
    q = div_half_up(n, col_(den).cast("decimal(38,0)"))
    return (q.cast("double") / F.lit(float(unit))).cast("double")


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, null equal to null."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out
