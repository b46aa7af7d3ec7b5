"""Distributed training and scoring of churn models."""
