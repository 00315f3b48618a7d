"""Tests for database extracts, using a Derby database embedded in the Spark process."""

import uuid

import pytest
from duecall.sources.database import Database


def test_settings_load_from_environment_and_are_hidden_from_repr(monkeypatch):
    # The JDBC URL and password are dummy values.
    monkeypatch.setenv("COLLECTION_URL", "jdbc:made-up://host")
    monkeypatch.setenv("COLLECTION_PASSWORD", "made-up-secret")
    database = Database.from_environment("COLLECTION")
    assert database.options == {"password": "made-up-secret"}
    assert "made-up" not in repr(database)
