"""Restartable Structured Streaming loads over the agent's feeds."""

from exposure.streaming.incidents import run_incident_stream
from exposure.streaming.tasks import run_task_state_stream

__all__ = ["run_incident_stream", "run_task_state_stream"]
