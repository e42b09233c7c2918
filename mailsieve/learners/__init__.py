"""Incremental learners trained one batch at a time. Only aggregates are collected to the driver."""

from dataclasses import fields

from mailsieve.learners.base import Learner, Model
from mailsieve.learners.linear import NewtonSvm, SubgradientSvm
from mailsieve.learners.naive_bayes import BernoulliNaiveBayes, MultinomialNaiveBayes

__all__ = [
    "BernoulliNaiveBayes",
    "Learner",
    "Model",
    "MultinomialNaiveBayes",
    "NewtonSvm",
    "SubgradientSvm",
    "learner_named",
]

_LEARNER_CLASSES = {
    cls.name: cls
    for cls in (
        BernoulliNaiveBayes,
        MultinomialNaiveBayes,
        NewtonSvm,
    )
}


def learner_named(name: str, **settings) -> Learner:
    """Create a learner from the name used in logs and saved models, such as ``bnb``, ``mnb`` or ``sgd``."""
    if name not in _LEARNER_CLASSES:
        raise ValueError(
            f"unknown learner {name!r}; choose one of {', '.join(_LEARNER_CLASSES)}"
        )
    if unknown_settings := settings.keys() - {
        field.name for field in fields(_LEARNER_CLASSES[name])
    }:
        raise ValueError(
            f"the learner {name} has no setting {', '.join(sorted(unknown_settings))}"
        )
    return _LEARNER_CLASSES[name](**settings)
