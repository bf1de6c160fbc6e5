"""Reusable DataFrame kernels: delivery selection, dedupe, pricing, allocation."""
