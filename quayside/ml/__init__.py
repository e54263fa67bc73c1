"""The shipment-delay model: training data, fitting, registry, scoring and evaluation."""
