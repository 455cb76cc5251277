"""Jobs that turn a raw text collection into training data for language models.

Every module holds one operator with its own general interface; ``jobs``
applies them to whole tables with production settings.
"""
