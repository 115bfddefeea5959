"""The teacher model that labels texts, and the student classifiers trained on its labels."""
