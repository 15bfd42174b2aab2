"""Stream jobs: the copy and the running word count, triggers and runs."""

from rivulet.streaming.jobs import copy_stream, count_words, legal_modes
from rivulet.streaming.runs import drain, new_run_folder, session_conf
from rivulet.streaming.triggers import Trigger

__all__ = [
    "Trigger",
    "copy_stream",
    "count_words",
    "drain",
    "legal_modes",
    "new_run_folder",
    "session_conf",
]
