"""Operators that prepare text, web pages, chats and vectors for language-model training."""
