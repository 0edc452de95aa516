"""Batch requests that ask a model to summarise support conversations.

The answers are what :mod:`kbspark.operators.tickets` reads: one function call with the five summary fields.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbspark.functions.text import is_blank
from kbspark.functions.tickets import SUMMARY_FIELDS

SUMMARY_FUNCTION = "resumir_atendimento"
INSTRUCTION = (
    "Resuma o atendimento abaixo para uma base de conhecimento. Preencha todos os campos da função, "
    "em português e sem dados pessoais."
)
# What each field is to hold.
FIELD_NOTES = {
    "pergunta_principal": "A pergunta principal do cliente.",
    "analise_pergunta": "O que está por trás da pergunta.",
    "orientacao_fornecida": "A orientação que o atendente deu.",
    "status_resolucao": "Se o problema foi resolvido.",
    "roteiro_resolucao": "Os passos que resolvem o problema.",
}


def request_json(model: str, custom_id: str, transcript: str) -> Column:
    """A request as JSON text. All but the id and the transcript is equal in all requests."""
    parameters = {
        "type": "object", "properties": {name: {"type": "string", "description": FIELD_NOTES[name]} for name in SUMMARY_FIELDS},
        "required": list(SUMMARY_FIELDS), "additionalProperties": False,
    }
    tools = [{"type": "function", "function": {"name": SUMMARY_FUNCTION, "strict": True, "parameters": parameters}}]
    choice = {"type": "function", "function": {"name": SUMMARY_FUNCTION}}
    fixed = json.dumps({"tools": tools, "tool_choice": choice}, ensure_ascii=False)[1:]
    message = lambda role, content: F.struct(F.lit(role).alias("role"), content.alias("content"))
    start = F.to_json(F.struct(F.lit(model).alias("model"), F.array(message("system", F.lit(INSTRUCTION)), message("user", F.col(transcript))).alias("messages")))
    body = F.concat(F.substring(start, F.lit(1), F.length(start) - 1), F.lit(", " + fixed))
    head = F.to_json(F.struct(F.col(custom_id).alias("custom_id"), F.lit("POST").alias("method"), F.lit("/v1/chat/completions").alias("url")))
    return F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(', "body": '), body, F.lit("}"))


def conversation_requests(conversations: DataFrame, model: str = "gpt-4o-mini") -> DataFrame:
    """``custom_id, n_turns, transcript, request`` of each conversation (``conv_id, turn, role, text``).

    Repeated rows count once and blank turns not at all; a conversation without others has no request.
    Turns are ordered by ``turn``, then role, then text, nulls last. A transcript is never cut.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where(~is_blank("text")).distinct()
    # Nulls would come first in an array's order.
    ordered = F.struct(F.col("turn").isNull().alias("no_turn"), "turn", F.col("role").isNull().alias("no_role"), "role", "text")
    line = lambda turn: F.concat(F.coalesce(F.concat(turn["role"], F.lit(": ")), F.lit("")), turn["text"])
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(ordered)).alias("turns"))
    transcripts = gathered.select(
        F.col("conv_id").cast("string").alias("custom_id"), F.size("turns").cast("bigint").alias("n_turns"), F.array_join(F.transform("turns", line), "\n").alias("transcript")
    )
    return transcripts.withColumn("request", request_json(model, "custom_id", "transcript"))
