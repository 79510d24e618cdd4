"""Configuration of a classification project."""

import json
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from modelyard.functions.numbers import all_finite
from modelyard.functions.text import column

DEFAULT_DEGREE = 3


@dataclass(frozen=True)
class Project:
    """A project's numeric inputs, string label and row key, and its dataset and experiment names."""

    inputs: tuple[str, ...]
    label: str
    key: str
    raw_dataset: str
    feature_experiment: str
    classifier_experiment: str

    @classmethod
    def from_json(cls, text: str) -> "Project":
        """Parse a project from a JSON object with this class's fields."""
        fields = json.loads(text)
        return cls(**fields | {"inputs": tuple(fields["inputs"])})

    @property
    def raw_schema(self) -> StructType:
        """The raw dataset schema: the inputs followed by the label, all non-nullable."""
        input_fields = [
            StructField(name, DoubleType(), nullable=False) for name in self.inputs
        ]
        return StructType(
            [*input_fields, StructField(self.label, StringType(), nullable=False)]
        )

    @property
    def feature_schema(self) -> StructType:
        """The feature dataset schema: the label, the inputs and the ``features`` vector."""
        input_fields = [StructField(name, DoubleType()) for name in self.inputs]
        label_field = StructField(self.label, StringType())
        return StructType(
            [label_field, *input_fields, StructField("features", VectorUDT())]
        )

    def usable(self, df: DataFrame) -> DataFrame:
        """Return the rows whose inputs are all finite."""
        return df.filter(all_finite(self.inputs))

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return the usable rows with a non-null label."""
        return self.usable(df).filter(column(self.label).isNotNull())
