"""Display expressions of the dashboard: count labels, shares and chart labels.

Rounding is exact half-up in integer arithmetic, so 1150 becomes 1.2K and a
share of 28.75 % becomes 28.8, whatever the binary value of the quotient.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Turkish month abbreviations, January to December, as the daily chart shows them.
TURKISH_MONTHS = ("Oca", "Şub", "Mar", "Nis", "May", "Haz", "Tem", "Ağu", "Eyl", "Eki", "Kas", "Ara")


def _half_up_tenths(numerator: Column, denominator: Column) -> Column:
    """round_half_up(10 * numerator / denominator) for non-negative longs.

    The remainder is removed before dividing, so the quotient is exact.
    """
    top = numerator * 20 + denominator
    bottom = denominator * 2
    return ((top - F.pmod(top, bottom)) / bottom).cast("long")


def _tenths_text(tenths: Column) -> Column:
    whole = ((tenths - F.pmod(tenths, F.lit(10))) / 10).cast("long")
    return F.concat(whole.cast("string"), F.lit("."), F.pmod(tenths, F.lit(10)).cast("string"))


def count_label(value: Column) -> Column:
    """Plain digits below 1000, thousands with one decimal and 'K' below a
    million, else millions with one decimal and 'M'."""
    v = value.cast("long")
    return (
        F.when(v < 1000, v.cast("string"))
        .when(v < 1000000, F.concat(_tenths_text(_half_up_tenths(v, F.lit(1000))), F.lit("K")))
        .otherwise(F.concat(_tenths_text(_half_up_tenths(v, F.lit(1000000))), F.lit("M")))
    )


def share_pct(value: Column, total: Column) -> Column:
    """100 * value / total rounded half up to one decimal; 0 when total is 0."""
    v = value.cast("long")
    t = total.cast("long")
    return F.when(t > 0, _half_up_tenths(v * 100, t) / 10.0).otherwise(F.lit(0.0)).cast("double")


def turkish_day_label(d: Column) -> Column:
    """Unpadded day of month, a space and the Turkish month, such as '5 Oca'."""
    months = F.array(*[F.lit(m) for m in TURKISH_MONTHS])
    return F.concat_ws(" ", F.dayofmonth(d).cast("string"), F.element_at(months, F.month(d)))


def hour_label(h: Column) -> Column:
    """Hour of day as 'HH:00'."""
    return F.format_string("%02d:00", h)
