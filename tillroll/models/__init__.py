"""Models trained on the order log and the access log."""
