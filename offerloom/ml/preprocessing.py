"""Preprocessing stages that are fitted on training customers and applied to all customers.

Each stage is a ``pyspark.ml`` estimator, so stages chain in a ``Pipeline`` and the fitted
``PipelineModel`` can be saved and applied to new members later.
"""

from fractions import Fraction
from itertools import pairwise, product

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.literals import array_literal, double_literal, quoted
from offerloom.operators.customers import BINNED_MEASURES, MISSING, bin_labels
from offerloom.operators.moments import compute_moments
from offerloom.operators.profiling import column_constancy
from offerloom.operators.quantiles import evenly_spaced_probabilities, exact_quantiles

# Sentinel value that the sign-up form stores for a missing age.
UNKNOWN_AGE = 118

MAX_CATEGORIES = 100_000


def _param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A persistable pipeline stage that takes its params as keyword arguments."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


def _age_or_null() -> Column:
    return F.nullif(F.col("age"), F.lit(UNKNOWN_AGE)).cast("double")


class DemographicImputer(_Stage, Estimator):
    """Computes the exact median age and income for imputation."""

    def _fit(self, dataset: DataFrame) -> "DemographicImputerModel":
        probabilities = [Fraction(1, 2)]
        cleaned_df = dataset.withColumn("age", _age_or_null())
        medians = exact_quantiles(
            cleaned_df, {"age": probabilities, "income": probabilities}
        )
        return DemographicImputerModel(
            medians={name: values[0] for name, values in medians.items()}
        )


class DemographicImputerModel(_Stage, Model):
    """Imputes missing gender, age and income, and adds missing-value indicators."""

    medians = _param("medians", "the median of age and of income")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        medians = self.getOrDefault(self.medians)
        return dataset.withColumns(
            {
                "gender": F.coalesce("gender", F.lit(MISSING)),
                "age": F.coalesce(_age_or_null(), F.lit(medians["age"])),
                "income": F.coalesce("income", F.lit(medians["income"])),
                "gender_NA": F.expr("int(gender IS NULL)"),
                "income_NA": F.expr("int(income IS NULL)"),
                "age_NA": F.expr(f"int(age <=> {UNKNOWN_AGE})"),
            }
        )


class Tenure(_Stage, Estimator):
    """Finds the latest registration date, used as the reference date for tenure."""

    def _fit(self, dataset: DataFrame) -> "TenureModel":
        return TenureModel(
            latest=dataset.agg(F.max("date_registered").cast("string")).first()[0]
        )


class TenureModel(_Stage, Model):
    """Adds ``days_registered``, which is negative for registrations after the reference date."""

    latest = _param("latest", "the date that tenure is counted up to")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        reference_date = F.lit(self.getOrDefault(self.latest)).cast("date")
        return dataset.withColumn(
            "days_registered", F.datediff(reference_date, "date_registered")
        )


class QuantileBinner(_Stage, Estimator):
    """Computes exact equal-frequency bin edges for multiple columns at once."""

    measures = _param(
        "measures", "per column: the prefix of its outputs and its number of bins"
    )
    strict = _param("strict", "whether values outside the learned range get no bin")

    def __init__(self, strict: bool = False, **params):
        super().__init__(strict=strict, **params)

    def _fit(self, dataset: DataFrame) -> "QuantileBinnerModel":
        measures = self.getOrDefault(self.measures)
        probabilities = {
            name: evenly_spaced_probabilities(n_bins)
            for name, (_, n_bins) in measures.items()
        }
        edges = exact_quantiles(dataset, probabilities)
        return QuantileBinnerModel(
            edges={
                name: (prefix, edges[name]) for name, (prefix, _) in measures.items()
            },
            strict=self.getOrDefault(self.strict),
        )


class QuantileBinnerModel(_Stage, Model):
    """Adds ``<prefix>_quantile_label``, ``_quantile_range``, ``_low`` and ``_high``.

    Bins include their upper edge, unlike those of ``Bucketizer``. Values outside the fitted
    range fall in the outer bins, or get nulls if ``strict``. Duplicate edges produce empty bins.
    """

    edges = _param(
        "edges", "per column: the prefix of its outputs and its ascending edges"
    )
    strict = _param("strict", "whether values outside the learned range get no bin")

    def __init__(self, strict: bool = False, **params):
        super().__init__(strict=strict, **params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        select_exprs = []
        for name, (prefix, edges) in self.getOrDefault(self.edges).items():
            bounds = [double_literal(edge) for edge in edges]
            values_by_suffix = {
                "quantile_label": [
                    f"'{label}'" for label in bin_labels(len(edges) - 1)
                ],
                "quantile_range": [
                    f"'({low}, {high}]'" for low, high in pairwise(edges)
                ],
                "low": bounds[:-1],
                "high": bounds[1:],
            }
            above_edge_exprs = [
                f"int({quoted(name)} > {bound})" for bound in bounds[1:-1]
            ]
            in_range = f"BETWEEN {bounds[0]} AND {bounds[-1]}"
            has_bin = in_range if self.getOrDefault(self.strict) else "IS NOT NULL"
            bin_index = " + ".join(
                [f"if({quoted(name)} {has_bin}, 0, NULL)", *above_edge_exprs]
            )
            select_exprs += [
                f"get(array({', '.join(values)}), {bin_index}) AS {quoted(f'{prefix}_{suffix}')}"
                for suffix, values in values_by_suffix.items()
            ]
        return dataset.selectExpr("*", *select_exprs)


class CategoryEncoder(_Stage, HasInputCols, Estimator):
    """Builds a vocabulary for each string column in ``inputCols``, in code-point order.

    All vocabularies are built in one pass. Since every row gets an indicator per category, fitting
    raises ``ValueError`` if their total size exceeds ``max_categories``, e.g. for an ID column.
    """

    max_categories = _param("max_categories", "the most values of all columns together")

    def __init__(self, max_categories: int = MAX_CATEGORIES, **params):
        super().__init__(max_categories=max_categories, **params)

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        columns = self.getInputCols()
        limit = self.getOrDefault(self.max_categories)
        values = F.posexplode(
            F.array(*(F.col(quoted(name)).cast("string") for name in columns))
        )
        distinct_values = (
            dataset.select(values).dropna().distinct().limit(limit + 1).collect()
        )
        if len(distinct_values) > limit:
            raise ValueError(f"{columns} have over {limit} categories")
        vocabularies = {name: [] for name in columns}
        for col_index, category in sorted(distinct_values):
            vocabularies[columns[col_index]].append(category)
        return CategoryEncoderModel(vocabularies=vocabularies)


class CategoryEncoderModel(_Stage, Model):
    """Adds ``<column>_code`` (the value's vocabulary index) and ``<column>_one_hot``.

    No level is dropped. Null and unseen values get a null code and an all-zero array.
    """

    vocabularies = _param("vocabularies", "per column: its categories in order")

    def _encoded(self, name: str) -> dict[str, Column]:
        levels = array_literal(self.getOrDefault(self.vocabularies)[name], "string")
        category = F.col(quoted(name)).cast("string")
        return {
            "category": category,
            "n_levels": F.size(levels),
            "code": (F.nullif(F.array_position(levels, category), F.lit(0)) - 1).cast(
                "int"
            ),
            "one_hot": F.transform(
                levels, lambda level: level.eqNullSafe(category).cast("int")
            ),
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = product(self.getOrDefault(self.vocabularies), ("code", "one_hot"))
        return dataset.withColumns(
            {
                f"{name}_{suffix}": self._encoded(name)[suffix]
                for name, suffix in outputs
            }
        )

    def as_rows(self, dataset: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the encoding in long format, with one row per input row and ``column_name``."""
        structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                *(
                    value.alias(field_name)
                    for field_name, value in self._encoded(name).items()
                ),
            )
            for name in self.getOrDefault(self.vocabularies)
        ]
        return dataset.select(*keep_cols, F.inline(F.array(*structs)))


class ConstantColumnDropper(_Stage, HasInputCols, Estimator):
    """Finds the columns in ``inputCols`` with exactly one distinct non-null value."""

    def _fit(self, dataset: DataFrame) -> "ConstantColumnDropperModel":
        constant_df = column_constancy(dataset, self.getInputCols()).filter(
            "is_constant"
        )
        return ConstantColumnDropperModel(
            dropped=[row.column_name for row in constant_df.collect()]
        )


class ConstantColumnDropperModel(_Stage, Model):
    """Drops the columns that were constant at fit time, so train and test keep the same schema."""

    dropped = _param("dropped", "the names of the constant columns")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.getOrDefault(self.dropped))


class Standardizer(_Stage, HasInputCols, Estimator):
    """Computes the mean and population standard deviation of ``inputCols``.

    MLlib's ``StandardScaler`` uses the sample standard deviation and only supports vector columns.
    """

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        columns = self.getInputCols()
        moments = compute_moments(dataset, columns)
        if moments is None:
            return StandardizerModel(scaling=dict.fromkeys(columns, (None, None)))
        stats = zip(moments.center.tolist(), moments.scale.tolist())
        return StandardizerModel(scaling=dict(zip(columns, stats)))


class StandardizerModel(_Stage, Model):
    """Replaces each column with ``(value - mean) / stddev``, or null if it has no fitted stats."""

    scaling = _param("scaling", "per column: what to subtract and what to divide by")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        select_exprs = {name: quoted(name) for name in dataset.columns}
        for name, stats in self.getOrDefault(self.scaling).items():
            center, scale = map(double_literal, stats)
            select_exprs[name] = (
                f"({quoted(name)} - {center}) / {scale} AS {quoted(name)}"
            )
        return dataset.selectExpr(*select_exprs.values())


def build_demographics_pipeline() -> Pipeline:
    """Build the imputation, tenure and quantile binning pipeline to fit on training customers."""
    return Pipeline(
        stages=[
            DemographicImputer(),
            Tenure(),
            QuantileBinner(measures=BINNED_MEASURES),
        ]
    )


def get_fitted_params(pipeline_model: PipelineModel) -> list[dict]:
    """Return the params of each stage of a fitted :func:`build_demographics_pipeline` as dicts."""
    return [
        {param.name: value for param, value in stage.extractParamMap().items()}
        for stage in pipeline_model.stages
    ]


def restore_demographics(fitted_params: list[dict]) -> PipelineModel:
    """Rebuild the fitted pipeline from the output of :func:`get_fitted_params`."""
    model_classes = (DemographicImputerModel, TenureModel, QuantileBinnerModel)
    return PipelineModel(
        [
            model_cls(**params)
            for model_cls, params in zip(model_classes, fitted_params, strict=True)
        ]
    )
