"""Project configuration for classifying flower species from four measurements."""

from modelyard.project import Project

MEASUREMENTS = (
    "sepal_length_cm",
    "sepal_width_cm",
    "petal_length_cm",
    "petal_width_cm",
)

FLOWERS = Project(
    inputs=MEASUREMENTS,
    label="class",
    key="specimen_id",
    raw_dataset="raw/flowers",
    feature_experiment="flower_features",
    classifier_experiment="flower_classification",
)

# Run ids of the deployed models and the challenger classifier.
DEPLOYED_FEATURE_RUN = "5d0c7e41a9b24c38b6f1e2a7c4d98b03"
DEPLOYED_CLASSIFIER_RUN = "b82f6a1c3e7d4950a4c9d0e5f7136c2e"
CHALLENGER_RUN = "e4a19c7b60d2483f9b5e8c1d2a7f4036"
