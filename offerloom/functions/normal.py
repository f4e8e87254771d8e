"""The quantile function of the standard normal distribution, as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerloom.functions.literals import double_literal, quoted

# Numerator and denominator coefficients of Wichura's rational approximations (Algorithm AS 241,
# 1988), highest degree first, for the central, tail and far-tail regions.
_CENTRAL_COEFFICIENTS = (
    """2509.0809287301226727 33430.575583588128105 67265.770927008700853 45921.953931549871457
    13731.693765509461125 1971.5909503065514427 133.14166789178437745 3.387132872796366608""",
    """5226.495278852854561 28729.085735721942674 39307.89580009271061 21213.794301586595867
    5394.1960214247511077 687.1870074920579083 42.313330701600911252 1""",
)
_TAIL_COEFFICIENTS = (
    """7.7454501427834140764e-4 0.0227238449892691845833 0.24178072517745061177
    1.27045825245236838258 3.64784832476320460504 5.7694972214606914055 4.6303378461565452959
    1.42343711074968357734""",
    """1.05075007164441684324e-9 5.475938084995344946e-4 0.0151986665636164571966
    0.14810397642748007459 0.68976733498510000455 1.6763848301838038494 2.05319162663775882187 1""",
)
_FAR_TAIL_COEFFICIENTS = (
    """2.01033439929228813265e-7 2.71155556874348757815e-5 0.0012426609473880784386
    0.026532189526576123093 0.29656057182850489123 1.7848265399172913358 5.4637849111641143699
    6.6579046435011037772""",
    """2.04426310338993978564e-15 1.4215117583164458887e-7 1.8463183175100546818e-5
    7.868691311456132591e-4 0.0148753612908506148525 0.13692988092273580531
    0.59983220655588793769 1""",
)


def _rational_function_sql(polynomials: tuple[str, str], x: str) -> str:
    polynomial_exprs = []
    for coefficients in polynomials:
        expr, *remaining = (
            double_literal(float(number)) for number in coefficients.split()
        )
        for coefficient in remaining:
            expr = f"({expr} * ({x}) + {coefficient})"
        polynomial_exprs.append(expr)
    return " / ".join(polynomial_exprs)


def normal_quantile(probability_col: str) -> Column:
    """Compute the standard normal quantile of a probability column, accurate to about 15 digits."""
    p = quoted(probability_col)
    q = f"({p} - 0.5D)"
    r = f"sqrt(-ln(least({p}, 1 - {p})))"
    return F.expr(
        f"""CASE WHEN abs({q}) <= 0.425D
                 THEN {q} * {_rational_function_sql(_CENTRAL_COEFFICIENTS, f"0.180625D - pow({q}, 2)")}
                 WHEN {r} <= 5 THEN sign({q}) * {_rational_function_sql(_TAIL_COEFFICIENTS, f"{r} - 1.6D")}
                 ELSE sign({q}) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, f"{r} - 5")} END"""
    )
