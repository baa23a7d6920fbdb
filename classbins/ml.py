"""``pyspark.ml`` stages: fit and apply the boundaries of a column or of all elements of a vector, and classify by bins."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbins.functions.binning import bin_id
from classbins.operators.transform import boundary_list
from classbins.plans.discretize import boundaries_by_feature, fit_cut_points, fit_dense, transform_dense


class _DiscretizerParams(HasInputCol, HasLabelCol, HasOutputCol):
    nulls = Param(Params._dummy(), "nulls", "'skip' leaves missing values out, 'zero' counts them as 0", TypeConverters.toString)
    castLabel = Param(Params._dummy(), "castLabel", "truncate fractional labels to integer classes", TypeConverters.toBoolean)
    allowMinCut = Param(Params._dummy(), "allowMinCut", "allow a cut at the minimum value", TypeConverters.toBoolean)
    outOfRange = Param(Params._dummy(), "outOfRange", "'error', 'clamp' or 'null' above the largest boundary", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(nulls="skip", castLabel=True, allowMinCut=True, outOfRange="error", labelCol="label")


class SupervisedDiscretizer(Estimator, _DiscretizerParams):
    """Fit the boundaries of ``inputCol`` that best separate the classes of ``labelCol``."""

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str | None = None,
        labelCol: str = "label",
        outputCol: str | None = None,
        nulls: str = "skip",
        castLabel: bool = True,
        allowMinCut: bool = True,
        outOfRange: str = "error",
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SupervisedDiscretizerModel":
        fit = fit_cut_points(
            dataset,
            self.getInputCol(),
            self.getLabelCol(),
            nulls=self.getOrDefault(self.nulls),
            cast_label=self.getOrDefault(self.castLabel),
            allow_min_cut=self.getOrDefault(self.allowMinCut),
        )
        model = SupervisedDiscretizerModel(boundaries=boundary_list(fit.cut_points))
        return self._copyValues(model)


class SupervisedDiscretizerModel(Model, _DiscretizerParams):
    """Replace ``inputCol`` (or write ``outputCol``) with bin ids under the fitted boundaries."""

    def __init__(self, boundaries: list[float] | None = None) -> None:
        super().__init__()
        self.boundaries = list(boundaries or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column = self.getInputCol()
        out = self.getOutputCol() if self.isDefined(self.outputCol) and self.isSet(self.outputCol) else column
        ids = bin_id(dataset[column], self.boundaries, self.getOrDefault(self.outOfRange))
        if out == column:
            return dataset.select(*[ids.alias(c) if c == column else dataset[c] for c in dataset.columns])
        return dataset.withColumn(out, ids)


class _VectorParams(HasInputCol, HasLabelCol, HasOutputCol):
    boundaries = Param(Params._dummy(), "boundaries", "boundaries of every vector element, [] where it had no values", TypeConverters.identity)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCol="features", labelCol="label", outputCol="bins")


class VectorDiscretizer(Estimator, _VectorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit the boundaries of every element of the array column ``inputCol`` against ``labelCol``, each on its own."""

    @keyword_only
    def __init__(self, *, inputCol: str = "features", labelCol: str = "label", outputCol: str = "bins") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "VectorDiscretizerModel":
        found = boundaries_by_feature(fit_dense(dataset, self.getInputCol(), self.getLabelCol()).cut_points)
        model = self._copyValues(VectorDiscretizerModel())
        return model._set(boundaries=[found.get(j, []) for j in range(max(found) + 1)])


class VectorDiscretizerModel(Model, _VectorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Write ``outputCol``: the bin id of every element; values above the fitted range go to the last bin, missing ones give NULL."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = [(j, float(cut), i) for j, cuts in enumerate(self.getOrDefault(self.boundaries)) for i, cut in enumerate(cuts)]
        cuts = dataset.sparkSession.createDataFrame(rows, "feature int, cut_point double, id int")
        return transform_dense(dataset, cuts, self.getInputCol(), self.getOutputCol(), out_of_range="clamp")


class BinIndicators(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Turn an array of bin ids into a vector with a 1 for the bin of each element, and for a missing one."""

    nElements = Param(Params._dummy(), "nElements", "elements of the array", TypeConverters.toInt)
    nBins = Param(Params._dummy(), "nBins", "most bins of an element", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, nElements: int | None = None, nBins: int | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        width = self.getOrDefault(self.nBins)

        def indicators(j):
            own = F.coalesce(F.get(self.getInputCol(), j), F.lit(0))
            return F.transform(F.sequence(F.lit(0), F.lit(width)), lambda b: (own == b).cast("double"))

        elements = F.sequence(F.lit(0), F.lit(self.getOrDefault(self.nElements) - 1))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.flatten(F.transform(elements, indicators))))


def fit_bin_classifier(df: DataFrame, vector: str = "features", label: str = "label", *, bins: str = "bins", predicted: str = "predicted"):
    """A ``PipelineModel`` that bins every element of ``vector`` and predicts ``label`` from the bin ids alone.

    The transformed table has the bin ids in ``bins`` and one of the labels of
    ``df``, as text, in ``predicted``. The model can be saved and loaded like
    any other; rows without a label take no part in the fit.
    """
    labelled = df.where(F.col(label).isNotNull())
    binner = VectorDiscretizer(inputCol=vector, labelCol=label, outputCol=bins).fit(labelled)
    boundaries = binner.getOrDefault(binner.boundaries)
    index = StringIndexer(inputCol=label, outputCol="bin_label_index", stringOrderType="alphabetAsc").fit(labelled)
    indicators = BinIndicators(inputCol=bins, outputCol="bin_indicators", nElements=len(boundaries), nBins=max(map(len, boundaries)))
    classifier = LogisticRegression(
        featuresCol="bin_indicators", labelCol="bin_label_index", predictionCol="predicted_index", rawPredictionCol="bin_margins", probabilityCol="bin_probabilities", regParam=0.001, maxIter=30
    )
    learnt = classifier.fit(indicators.transform(index.transform(binner.transform(labelled))))
    names = IndexToString(inputCol="predicted_index", outputCol=predicted, labels=index.labels)
    return Pipeline(stages=[binner, indicators, learnt, names]).fit(labelled.limit(0))
