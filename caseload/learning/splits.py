"""Assign requests to the train, test and score-only splits."""

from caseload.schemas import KEY


def assign_split(has_label: str) -> str:
    """Assign `score` if unlabeled; otherwise `test` if the key ends in 0 or 1, else `train`.

    Splitting by key keeps each request in the same split across runs.
    """
    return f"""CASE WHEN NOT {has_label} THEN 'score'
                    WHEN right({KEY}, 1) IN ('0', '1') THEN 'test'
                    ELSE 'train' END"""
