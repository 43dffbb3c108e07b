"""Synthetic data: template-shaped tables and streams, workflow event logs."""

from fleetlens.synth.generate import check_template, generate, generate_documents, generate_stream
from fleetlens.synth.template import TemplateError
from fleetlens.synth.workflow import generate_all, generate_events, read_templates, read_workflows

__all__ = [
    "TemplateError", "check_template", "generate", "generate_all", "generate_documents", "generate_events",
    "generate_stream", "read_templates", "read_workflows",
]
